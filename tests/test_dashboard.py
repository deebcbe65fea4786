"""Job-monitoring views on hand-made run and write logs."""

import datetime as dt

from stormlake.plans.dashboard import job_status, write_totals, write_types


def test_job_status_ok_error_and_stale(spark):
    log = spark.createDataFrame([("rain", dt.date(2024, 1, 31), 0), ("rain", dt.date(2024, 1, 30), 2),
                                 ("wells", dt.date(2024, 1, 31), None), ("wells", dt.date(2024, 1, 31), 1),
                                 ("baro", dt.date(2024, 1, 30), None), ("assets", dt.date(2024, 1, 31), None)],
                                "job string, date date, exit_code int")
    got = {r.job: (r.last_run, r.exit_code, r.status) for r in job_status(log, dt.date(2024, 2, 1)).collect()}
    assert got == {"rain": (dt.date(2024, 1, 31), 0, "ok"), "wells": (dt.date(2024, 1, 31), 1, "error"),
                   "baro": (dt.date(2024, 1, 30), 0, "stale"), "assets": (dt.date(2024, 1, 31), 0, "ok")}


def test_write_totals_and_type_lists(spark):
    log = spark.createDataFrame([("wells", dt.date(2024, 1, 1), 10, "level"), ("wells", dt.date(2024, 1, 1), 5, "level"),
                                 ("wells", dt.date(2024, 1, 1), 7, "groundwater")],
                                "job string, date date, records long, type string")
    got = {r.type: (r.records, r.n_writes) for r in write_totals(log).collect()}
    assert got == {"level": (15, 2), "groundwater": (7, 1)}
    assert write_types(log).first().types == "groundwater, level"
