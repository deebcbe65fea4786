"""Fieldwork views: construction phases, monitoring status, field tests, loggers and names.

These views combine deployments and wells with the field-test, project and
inventory tables of the warehouse.  Each takes its tables as DataFrames, so
they run over whatever store holds them; the small tables (tests, projects,
lookups) are joined to the larger ones with Spark's size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.functions.ids import PUBLIC_SITE, system_of_site
from stormlake.functions.rules import construction_phase, display_name
from stormlake.functions.time import turnaround_days
from stormlake.operators.changes import insert_missing
from stormlake.operators.relational import stack
from stormlake.sources.sinks import append_table, read_stored
from stormlake.sources.tables import table

POST_CONSTRUCTION = 2
PRE_CONSTRUCTION = 3
LONG_TERM = 2
TEST_TERM = 3
COMPLETED = ("Construction-Substantially Complete", "Closed")
TREE = "Stormwater Tree"
MILESTONES = ("construction_start_date", "pc_ntp_date", "construction_complete_date", "contract_closed_date")


def _level_at_sites(deployments: DataFrame, wells: DataFrame) -> DataFrame:
    d = deployments.where(F.col("sensor_purpose") == 1).join(wells.select("ow_uid", "smp_id"), "ow_uid")
    return d.withColumn("system_id", system_of_site("smp_id")).withColumn("day", F.to_date("deployment_dtime"))


def phases(deployments: DataFrame, wells: DataFrame, system_tests: DataFrame, projects: DataFrame) -> DataFrame:
    """Construction phase of each deployment at a public site.

    The phase of a system test of the deployment's system on the same day
    comes first (the lowest phase id when there are several); else a
    long-term deployment is post-construction; else the phase of the
    deployment date against the system's project milestones.  One row per
    deployment, with the rule that decided it.
    """
    d = (deployments.join(wells.select("ow_uid", "smp_id"), "ow_uid")
         .where(F.col("smp_id").rlike(PUBLIC_SITE))
         .withColumn("system_id", system_of_site("smp_id")).withColumn("day", F.to_date("deployment_dtime")))
    t = (system_tests.select("system_id", F.to_date("test_date").alias("day"), "con_phase_lookup_uid")
         .groupBy("system_id", "day").agg(F.min("con_phase_lookup_uid").alias("_test_phase")))
    p = projects.select("system_id", "construction_start_date", "pc_ntp_date", "construction_complete_date",
                        "contract_closed_date")
    j = d.join(t, ["system_id", "day"], "left").join(p, "system_id", "left")
    by_dates = construction_phase("day", "construction_start_date", "pc_ntp_date", "construction_complete_date",
                                  "contract_closed_date")
    long_term = F.col("long_term_lookup_uid") == LONG_TERM
    phase = F.coalesce(F.col("_test_phase"), F.when(long_term, F.lit(POST_CONSTRUCTION)), by_dates)
    rule = (F.when(F.col("_test_phase").isNotNull(), F.lit("system_test"))
            .when(long_term, F.lit("long_term")).otherwise(F.lit("project_dates")))
    return j.select("deployment_uid", "ow_uid", "smp_id", "system_id", "deployment_dtime",
                    phase.cast("int").alias("con_phase_lookup_uid"), rule.alias("rule"))


def run_deployment_phases(spark: SparkSession, deployments: DataFrame, wells: DataFrame, system_tests: DataFrame,
                          projects: DataFrame, target: str) -> DataFrame | None:
    """Store the phase of deployments not stored yet; stored phases are never revised.

    Returns the rows written per phase.  A second run writes nothing.
    """
    stored = read_stored(spark, target, "deployment_uid bigint, ow_uid bigint, smp_id string, system_id string, "
                         "deployment_dtime timestamp_ntz, con_phase_lookup_uid int, rule string")
    fresh = insert_missing(stored, phases(deployments, wells, system_tests, projects), "deployment_uid")
    return append_table(fresh, target, count_by=["con_phase_lookup_uid"])


def post_construction(deployments: DataFrame, wells: DataFrame, system_tests: DataFrame) -> DataFrame:
    """Sites of level deployments, leaving out deployments dated on a non-post-construction test of their system."""
    d = _level_at_sites(deployments, wells)
    bad = (system_tests.where(F.col("con_phase_lookup_uid") != POST_CONSTRUCTION)
           .select("system_id", F.to_date("test_date").alias("day")).distinct())
    kept = d.join(bad, ["system_id", "day"], "left_anti")
    return kept.groupBy("smp_id", "system_id").agg(F.count(F.lit(1)).alias("n_deployments"))


def _without(sites: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    for other in others:
        sites = sites.join(other.select(key).distinct(), key, "left_anti")
    return sites


def unmonitored(sites: DataFrame, deployments: DataFrame, wells: DataFrame, records: DataFrame, as_of: _dt.date,
                postcon_only: bool = False, exclude_planned: bool = False, pavement_years: int = 2) -> DataFrame:
    """Built, maintained sites that nobody has monitored or tested and that are not on the deny list.

    ``sites`` comes from :func:`site_register`, ``records`` are the field
    records.  A level deployment or a test of the system counts whatever its
    age, a pavement test only in the ``pavement_years`` before ``as_of``.
    Systems with a tree and a capture test are left out.  With
    ``postcon_only`` only monitoring and system tests after construction
    count; with ``exclude_planned`` sites with planned work at the site or
    its system are left out too.
    """
    tests = system_tests(records)
    if postcon_only:
        monitored = post_construction(deployments, wells, tests)
        tests = tests.where(F.col("con_phase_lookup_uid") == POST_CONSTRUCTION)
    else:
        monitored = _level_at_sites(deployments, wells)
    trees = sites.where("is_tree").join(_of_kind(records, "capture").select("system_id"), "system_id", "left_semi")
    s = _without(sites.where("maintained"), "site_id", monitored.withColumnRenamed("smp_id", "site_id"), _denied(records),
                 _recent_pavement_tests(records, as_of, pavement_years))
    s = _without(s, "system_id", tests, trees)
    if exclude_planned:
        planned = _of_kind(records, "planned")
        s = _without(s, "site_id", planned.select(F.col("smp_id").alias("site_id")))
        s = _without(s, "system_id", planned)
    return s.select("site_id", "system_id", F.lit(postcon_only).alias("postcon_only"),
                    F.lit(exclude_planned).alias("exclude_planned"))


def unmonitored_active(sites: DataFrame, deployments: DataFrame, wells: DataFrame, records: DataFrame,
                       as_of: _dt.date, pavement_years: int = 2) -> DataFrame:
    """Completed sites without monitoring; the flag tells whether their system is monitored elsewhere.

    Systems with a test or an inactive component, denied sites, trees in
    capture-tested systems and sites with a recent pavement test are left out.
    """
    monitored = _level_at_sites(deployments, wells)
    captured = _of_kind(records, "capture").select("system_id").distinct().withColumn("_captured", F.lit(True))
    elsewhere = monitored.select("system_id").distinct().withColumn("_monitored", F.lit(True))
    s = _without(sites.where("completed"), "site_id", monitored.withColumnRenamed("smp_id", "site_id"), _denied(records),
                 _recent_pavement_tests(records, as_of, pavement_years))
    s = _without(s, "system_id", system_tests(records), _inactive_systems(records)).join(captured, "system_id", "left")
    return (s.where(~(F.col("is_tree") & F.col("_captured").isNotNull())).join(elsewhere, "system_id", "left")
            .select("site_id", "system_id", F.col("_monitored").isNotNull().alias("monitored_in_system")))


# ---------------------------------------------------------------- registers behind the views

def _of_kind(records: DataFrame, kind: str) -> DataFrame:
    return records.where(F.col("record_kind") == kind)


def system_tests(records: DataFrame) -> DataFrame:
    """Tests of whole systems with a known water volume."""
    return _of_kind(records, "srt").select("system_id", "test_date", "con_phase_lookup_uid")


def _denied(records: DataFrame) -> DataFrame:
    return _of_kind(records, "deny").select(F.col("smp_id").alias("site_id"))


def _recent_pavement_tests(records: DataFrame, as_of: _dt.date, years: int) -> DataFrame:
    since = F.add_months(F.lit(as_of), -12 * years)
    return _of_kind(records, "pavement").where(F.col("test_date") > since).select(F.col("smp_id").alias("site_id"))


def _inactive_systems(records: DataFrame) -> DataFrame:
    """Systems with a component out of service or a plugged inlet; an unknown status counts as active."""
    off = (F.col("lifecycle_status") != "ACT") | ((F.col("component_kind") == "inlet") & (F.col("plug_status") != "ONLINE"))
    return _of_kind(records, "component").where(F.coalesce(off, F.lit(False))).select(
        F.regexp_extract(F.trim("component_id"), r"^(\d+-\d+)-\d+-\d+$", 1).alias("system_id"))


def site_register(places: DataFrame) -> DataFrame:
    """Built public sites of a known type, depaving aside: ``site_id, system_id, maintained, completed, is_tree``."""
    return (places.where((F.col("place_kind") == "site") & F.col("not_built_retired").isNull() & (F.col("smp_type") != "Depaving"))
            .select(F.col("place_id").alias("site_id"), system_of_site("place_id").alias("system_id"), "maintained",
                    F.col("project_status").isin(*COMPLETED).alias("completed"), (F.col("smp_type") == TREE).alias("is_tree")))


def system_projects(places: DataFrame, projects: DataFrame) -> DataFrame:
    """Milestone dates per public system; where its sites have several projects, those of the lowest project id."""
    sites = places.where(F.col("place_kind") == "site").select(system_of_site("place_id").alias("system_id"), "project_id")
    return (sites.where("system_id IS NOT NULL").join(projects.select("project_id", *MILESTONES), "project_id")
            .groupBy("system_id").agg(F.min_by(F.struct(*MILESTONES), "project_id").alias("_p")).select("system_id", "_p.*"))


# ---------------------------------------------------------------- jobs over a tables folder

def _last_day(deployments: DataFrame) -> _dt.date:
    """Day of the newest deployment, taken as the day of the report."""
    return deployments.agg(F.to_date(F.max("deployment_dtime"))).first()[0] or _dt.date.today()


def deployment_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Construction phase of each public deployment, with the rule that decided it."""
    d, w, places, records, projects = (table(spark, tables_dir, t) for t in
                                       ("deployments", "wells", "places", "field_records", "projects"))
    return phases(d, w, system_tests(records), system_projects(places, projects))


def post_construction_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites with level monitoring after construction."""
    d, w, records = (table(spark, tables_dir, t) for t in ("deployments", "wells", "field_records"))
    return post_construction(d, w, system_tests(records))


def unmonitored_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites still to be monitored, once for each pair of switches of :func:`unmonitored`."""
    d, w, places, records = (table(spark, tables_dir, t) for t in ("deployments", "wells", "places", "field_records"))
    sites, as_of = site_register(places), _last_day(d)
    return stack(*[unmonitored(sites, d, w, records, as_of, postcon_only=a, exclude_planned=b)
                   for a in (False, True) for b in (False, True)])


def unmonitored_active_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sites still to be monitored."""
    d, w, places, records = (table(spark, tables_dir, t) for t in ("deployments", "wells", "places", "field_records"))
    return unmonitored_active(site_register(places), d, w, records, _last_day(d))


def sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logger of the inventory with its current well."""
    d, w, records = (table(spark, tables_dir, t) for t in ("deployments", "wells", "field_records"))
    sensors = _of_kind(records, "logger").select(
        F.col("record_uid").alias("inventory_sensors_uid"), F.col("sensor_model").alias("model"),
        F.col("sensor_status").alias("status"), "issue_one", "issue_two")
    return inventory(sensors, d, w)


def latest_inlet_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest capture-efficiency test of each inlet."""
    tests = _of_kind(table(spark, tables_dir, "field_records"), "capture").select(
        F.col("record_uid").alias("capture_efficiency_uid"), "component_id", "test_date", "low_flow_efficiency_pct")
    return latest_per_key(tests, "component_id", "test_date", "capture_efficiency_uid")


def infiltration_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later trials of each pavement test beside its first, with the mean rate per site, project and date."""
    records, places = table(spark, tables_dir, "field_records"), table(spark, tables_dir, "places")
    sites = places.where(F.col("place_kind") != "system").select(F.col("place_id").alias("smp_id"), F.col("project_id").alias("project"))
    tests = _of_kind(records, "pavement").select(F.col("record_uid").alias("test_uid"), "smp_id", "test_date", "prewet_rate_inhr")
    trials = _of_kind(records, "trial").select(F.col("pavement_uid").alias("test_uid"), F.col("record_uid").alias("results_uid"), "rate_inhr")
    return widen_trials(tests.join(sites, "smp_id", "left"), trials)


def project_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per public and private site."""
    places, projects = table(spark, tables_dir, "places"), table(spark, tables_dir, "projects")
    sites = places.where(F.col("place_kind") != "system").select(
        F.col("place_id").alias("site_id"), "project_id", "place_kind", F.col("project_name").alias("own_name"))
    named = sites.join(projects.select("project_id", "project_name", "custom_name"), "project_id", "left") \
        .withColumn("name", F.coalesce("own_name", "project_name"))
    return name_list(named.where("place_kind = 'site'"), named.where("place_kind = 'private'"),
                     named.where("custom_name IS NOT NULL").select("site_id", F.col("custom_name").alias("name")))


# ---------------------------------------------------------------- loggers, tests and names

def inventory(sensors: DataFrame, deployments: DataFrame, wells: DataFrame) -> DataFrame:
    """Each logger with model, status, two issues and the well of its open deployment.

    The open deployment is joined with its condition in the ON clause, so
    loggers without one keep their row; a logger with two open deployments
    shows the latest.
    """
    open_d = deployments.where(F.col("collection_dtime").isNull()).select(
        "inventory_sensors_uid", "ow_uid", "deployment_dtime", "deployment_uid")
    latest = (open_d.groupBy("inventory_sensors_uid")
              .agg(F.max_by(F.struct("ow_uid", "deployment_dtime"),
                            F.struct("deployment_dtime", "deployment_uid")).alias("_d")))
    s = sensors.join(latest, "inventory_sensors_uid", "left")
    w = wells.select("ow_uid", "smp_id", "ow_suffix")
    return (s.withColumn("ow_uid", F.col("_d.ow_uid")).withColumn("deployed_since", F.col("_d.deployment_dtime"))
            .join(w, "ow_uid", "left")
            .select("inventory_sensors_uid", "model", "status", "issue_one", "issue_two", "ow_uid", "smp_id",
                    "ow_suffix", "deployed_since"))


def latest_per_key(df: DataFrame, key: str, time: str, uid: str) -> DataFrame:
    """Latest row per key, ties to the lowest uid; rows with a NULL key all survive.

    A grouped ``max_by`` on (time, -uid), so a key with very many rows is
    combined map-side rather than sorted in one task.
    """
    rest = [c for c in df.columns if c != key]
    keyed = (df.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.max_by(F.struct(*rest), F.struct(F.col(time), -F.col(uid))).alias("_r"))
             .select(key, *[F.col("_r." + c).alias(c) for c in rest]).select(*df.columns))
    return keyed.unionByName(df.where(F.col(key).isNull()))


def widen_trials(tests: DataFrame, results: DataFrame) -> DataFrame:
    """Each later trial of a pavement test beside its first trial, with the test's rate.

    The rate is the pre-wet rate when the test has one, else the mean of the
    first and the later trial, else the first trial alone; a test with three
    trials gives two rows.  Adds the mean rate of the site, project and date.
    """
    order = Window.partitionBy("test_uid").orderBy("results_uid")
    r = results.withColumn("trial", F.row_number().over(order))
    first = r.where(F.col("trial") == 1).select("test_uid", F.col("rate_inhr").alias("first_rate_inhr"))
    later = r.where(F.col("trial") > 1).select("test_uid", "trial", F.col("rate_inhr").alias("trial_rate_inhr"))
    j = tests.join(first, "test_uid", "left").join(later, "test_uid", "left")
    mean2 = (F.col("first_rate_inhr") + F.col("trial_rate_inhr")) / 2
    rate = F.coalesce(F.col("prewet_rate_inhr"), mean2, F.col("first_rate_inhr"))
    out = j.withColumn("rate_inhr", F.round(rate, 4).cast("decimal(8,4)"))
    visit = Window.partitionBy("smp_id", "project", "test_date")
    mean = F.round(F.avg("rate_inhr").over(visit), 4).cast("decimal(8,4)")
    return out.withColumn("site_mean_rate_inhr", mean).select(
        "test_uid", "smp_id", "project", "test_date", "trial", "first_rate_inhr", "trial_rate_inhr",
        "prewet_rate_inhr", "rate_inhr", "site_mean_rate_inhr")


def name_list(public: DataFrame, private: DataFrame, custom: DataFrame) -> DataFrame:
    """One name per site for public and private sites; a custom name wins over the registered one."""
    names = stack(public.select("site_id", "name", F.lit(True).alias("is_public")),
                  private.select("site_id", "name", F.lit(False).alias("is_public")))
    c = custom.select("site_id", F.col("name").alias("_custom"))
    return (names.join(c, "site_id", "left")
            .select("site_id", F.coalesce("_custom", "name").alias("name"), "is_public").distinct())


TEST_KINDS = ("pavement", "capture", "investigation", "srt", "inlet")
PHASE_LABELS = {1: "Construction", 2: "Post-Construction", 3: "Pre-Construction", 4: "Unknown"}


def place_names(places: DataFrame, projects: DataFrame) -> DataFrame:
    """``place_id, place_name`` of sites and systems; a custom name wins.

    A system takes the name of its sites' lowest project id.
    """
    own = projects.select("project_id", "custom_name", F.col("project_name").alias("_registered"))
    sites = places.where(F.col("place_kind") != "system").join(own, "project_id", "left").select(
        "place_id", "place_kind", "system_id", "project_id", F.coalesce("custom_name", "project_name", "_registered").alias("place_name"))
    systems = (sites.where("place_kind = 'site' AND place_name IS NOT NULL").groupBy(F.col("system_id").alias("place_id"))
               .agg(F.min_by("place_name", F.struct("project_id", "place_id")).alias("place_name")))
    return sites.select("place_id", "place_name").unionByName(systems)


def named_work(records: DataFrame, places: DataFrame, projects: DataFrame) -> DataFrame:
    """Field records with the place they belong to, its display name and ownership, and the phase label.

    The place is the site, else the system.  Records without either are named by their own site
    name or by the project of their work number.
    """
    titles = projects.where("work_number IS NOT NULL").groupBy("work_number").agg(F.min_by("project_title", "project_id").alias("_title"))
    r = records.withColumn("place_id", F.coalesce("smp_id", "system_id"))
    r = r.join(place_names(places, projects), "place_id", "left").join(titles, "work_number", "left")
    phase = F.coalesce(*[F.when(F.col("con_phase_lookup_uid") == k, F.lit(v)) for k, v in PHASE_LABELS.items()])
    return (r.withColumn("display_name", display_name("site_name", "place_name", "_title", "work_number"))
            .withColumn("is_public", F.col("place_id").rlike(r"^\d+-\d+(-\d+)?$")).withColumn("phase", phase))


def completed_tests(records: DataFrame, places: DataFrame, projects: DataFrame) -> DataFrame:
    """Completed field tests with kind, place, name, ownership, phase and days from test to summary."""
    done = named_work(records.where(F.col("record_kind").isin(*TEST_KINDS)), places, projects)
    return done.select(F.col("record_uid").alias("test_uid"), F.col("record_kind").alias("kind"), "place_id", "display_name", "is_public",
                       "phase", "test_date", "summary_date", turnaround_days("test_date", "summary_date").alias("turnaround_days"))


def planned_work(records: DataFrame, places: DataFrame, projects: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Planned work of the given kinds with its place, name, phase and priority."""
    planned = _of_kind(records, "planned").where(F.col("work_kind").isin(*kinds))
    return named_work(planned, places, projects).select(
        F.col("record_uid").alias("planned_uid"), F.col("work_kind").alias("kind"), "place_id", "display_name", "is_public", "phase", "priority")


def planned_tests(records: DataFrame, places: DataFrame, projects: DataFrame) -> DataFrame:
    """Planned field tests; system tests add the storage volume of their system per inch of its design storm.

    The volume is NULL without a design storm.
    """
    per_inch = F.try_divide(F.col("storage_volume_ft3"), F.col("storm_size_in"))
    designs = places.where("place_kind = 'system'").select("place_id", F.round(per_inch, 4).cast("decimal(12,4)").alias("_per_inch"))
    return (planned_work(records, places, projects, TEST_KINDS).join(designs, "place_id", "left")
            .withColumn("volume_per_inch_ft3", F.when(F.col("kind") == "srt", F.col("_per_inch")))
            .select("planned_uid", "kind", "place_id", "display_name", "is_public", "phase", "priority", "volume_per_inch_ft3"))


def _work_tables(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [table(spark, tables_dir, t) for t in ("field_records", "places", "projects")]


def field_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed field tests of all five kinds."""
    return completed_tests(*_work_tables(spark, tables_dir))


def planned_field_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned field tests of all five kinds."""
    return planned_tests(*_work_tables(spark, tables_dir))


def planned_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned logger deployments with their site and priority."""
    return planned_work(*_work_tables(spark, tables_dir), kinds=("deployment",))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NAMED_WORK_SQL = r"""
WITH site AS (SELECT pl.*, coalesce(pr.custom_name, pl.project_name, pr.project_name) AS place_name
              FROM places pl LEFT JOIN projects pr USING (project_id) WHERE place_kind <> 'system'),
names AS (SELECT place_id, place_name FROM site
          UNION ALL
          SELECT system_id, place_name FROM site WHERE place_kind = 'site' AND place_name IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY system_id ORDER BY project_id NULLS FIRST, place_id) = 1)
SELECT r.*, coalesce(r.smp_id, r.system_id) AS place_id,
       coalesce(r.site_name, n.place_name, t.project_title || ' (WN ' || r.work_number || ')') AS display_name,
       regexp_matches(coalesce(r.smp_id, r.system_id), '^\d+-\d+(-\d+)?$') AS is_public,
       CASE con_phase_lookup_uid WHEN 1 THEN 'Construction' WHEN 2 THEN 'Post-Construction' WHEN 3 THEN 'Pre-Construction'
                                 WHEN 4 THEN 'Unknown' END AS phase
FROM field_records r LEFT JOIN names n ON n.place_id = coalesce(r.smp_id, r.system_id)
LEFT JOIN (SELECT work_number, arg_min(project_title, project_id) AS project_title FROM projects GROUP BY 1) t USING (work_number)
"""
FIELD_TESTS_SQL = f"""
SELECT record_uid AS test_uid, record_kind AS kind, place_id, display_name, is_public, phase, test_date, summary_date,
       CAST(summary_date - test_date AS INTEGER) AS turnaround_days
FROM ({_NAMED_WORK_SQL}) WHERE record_kind IN ('pavement', 'capture', 'investigation', 'srt', 'inlet')
"""
PLANNED_DEPLOYMENTS_SQL = f"""
SELECT record_uid AS planned_uid, work_kind AS kind, place_id, display_name, is_public, phase, priority
FROM ({_NAMED_WORK_SQL}) WHERE record_kind = 'planned' AND work_kind = 'deployment'
"""
PLANNED_FIELD_TESTS_SQL = f"""
SELECT w.record_uid AS planned_uid, w.work_kind AS kind, w.place_id, w.display_name, w.is_public, w.phase, w.priority,
       CASE WHEN w.work_kind = 'srt' AND s.storm_size_in <> 0
            THEN CAST(round(s.storage_volume_ft3 / s.storm_size_in, 4) AS DECIMAL(12,4)) END AS volume_per_inch_ft3
FROM ({_NAMED_WORK_SQL}) w LEFT JOIN places s ON s.place_id = w.place_id AND s.place_kind = 'system'
WHERE w.record_kind = 'planned' AND w.work_kind <> 'deployment'
"""
