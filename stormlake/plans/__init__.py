"""End-to-end jobs and reporting views, each a function of ``(spark, tables_dir)``."""
