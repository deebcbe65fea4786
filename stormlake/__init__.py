"""stormlake: Spark DataFrame jobs for stormwater-monitoring warehouses.

The library loads sensor series (rain gauges, radar cells, observation wells,
barometric loggers), cuts rainfall into storms, mirrors upstream asset
registers by change capture, matches complaints to parcels and stormwater
systems by geometry, and builds the reporting views that field crews use.

Every operator takes and returns a ``pyspark.sql.DataFrame`` (or a ``Column``
for scalar rules), so Catalyst plans the whole job and the work runs on the
executors.  Packages:

* ``functions``  column expressions: id parsing, clocks, fiscal quarters,
  row fingerprints, text cleaning and the domain rules.
* ``operators``  table operators: relational helpers, time series (storms,
  repairs, gaps), change capture, spatial joins and data-quality checks.
* ``sources``    readers for raw exports and file listings, and sinks
  (append, versioned replace, CSV export, run logs).
* ``plans``      the end-to-end jobs and reporting views, each a function of
  ``(spark, tables_dir)``.
* ``streaming``  Structured Streaming versions of the recurring loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
