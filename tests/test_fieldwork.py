"""Hand-made cases for the fieldwork views."""

import datetime as dt

from stormlake.plans import fieldwork


def test_latest_per_key_ties_to_lowest_uid_and_keeps_null_keys(spark):
    rows = [(1, "a", dt.date(2024, 1, 1)), (2, "a", dt.date(2024, 2, 1)), (3, "a", dt.date(2024, 2, 1)),
            (4, None, dt.date(2024, 1, 1)), (5, None, dt.date(2024, 1, 2)), (6, "b", dt.date(2023, 1, 1))]
    df = spark.createDataFrame(rows, "uid long, inlet string, test_date date")
    got = sorted(r.uid for r in fieldwork.latest_per_key(df, "inlet", "test_date", "uid").collect())
    assert got == [2, 4, 5, 6]


def test_widen_trials_pairs_each_later_trial_with_the_first(spark):
    tests = spark.createDataFrame([(1, "s", "p", dt.date(2024, 1, 1), None), (2, "s", "p", dt.date(2024, 1, 1), 5.0),
                                   (3, "t", "p", dt.date(2024, 1, 1), None)],
                                  "test_uid long, smp_id string, project string, test_date date, prewet_rate_inhr double")
    results = spark.createDataFrame([(1, 10, 2.0), (1, 11, 4.0), (1, 12, 6.0), (2, 20, 1.0), (2, 21, 3.0), (3, 30, 7.0)],
                                    "test_uid long, results_uid long, rate_inhr double")
    got = sorted((r.test_uid, r.trial, float(r.rate_inhr)) for r in fieldwork.widen_trials(tests, results).collect())
    assert got == [(1, 2, 3.0), (1, 3, 4.0), (2, 2, 5.0), (3, None, 7.0)]


def test_construction_phase_by_dates_tests_and_term(spark):
    deps = spark.createDataFrame(
        [(1, 10, 1, 1, dt.datetime(2024, 3, 1, 9)), (2, 10, 1, 2, dt.datetime(2024, 5, 1, 9)),
         (3, 10, 1, 1, dt.datetime(2021, 1, 1, 9)), (4, 10, 1, 2, dt.datetime(2024, 6, 1, 9)),
         (5, 11, 1, 1, dt.datetime(2024, 3, 1, 9))],
        "deployment_uid long, ow_uid long, sensor_purpose int, long_term_lookup_uid int, deployment_dtime timestamp_ntz")
    wells = spark.createDataFrame([(10, "1-2-3"), (11, "12345")], "ow_uid long, smp_id string")
    tests = spark.createDataFrame([("1-2", dt.datetime(2024, 6, 1, 12), 3), ("1-2", dt.datetime(2024, 6, 1, 8), 1)],
                                  "system_id string, test_date timestamp_ntz, con_phase_lookup_uid int")
    projects = spark.createDataFrame([("1-2", dt.date(2023, 1, 1), None, dt.date(2023, 12, 31), None)],
                                     "system_id string, construction_start_date date, pc_ntp_date date, "
                                     "construction_complete_date date, contract_closed_date date")
    got = {r.deployment_uid: (r.con_phase_lookup_uid, r.rule)
           for r in fieldwork.phases(deps, wells, tests, projects).collect()}
    assert got == {1: (2, "project_dates"), 2: (2, "long_term"), 3: (3, "project_dates"), 4: (1, "system_test")}


def test_each_exclusion_and_switch_of_the_unmonitored_sites(spark):
    day, old = dt.date(2024, 6, 1), dt.date(2020, 6, 1)
    kinds = {i: "Stormwater Tree" if i == 5 else "Depaving" if i == 8 else "Basin" for i in range(1, 14)}
    sites = fieldwork.site_register(spark.createDataFrame(
        [(f"{i}-1-1", "site", None, kind, "Closed", True) for i, kind in kinds.items()] + [("14-1-1", "site", "Retired", "Basin", "Closed", True)],
        "place_id string, place_kind string, not_built_retired string, smp_type string, project_status string, maintained boolean"))
    wells = spark.createDataFrame([(1, "1-1-1"), (2, "2-1-1"), (3, "13-1-2")], "ow_uid long, smp_id string")
    deployments = spark.createDataFrame([(u, u, 1, dt.datetime(2024, 6, 1, 9)) for u in (1, 2, 3)],
                                        "deployment_uid long, ow_uid long, sensor_purpose int, deployment_dtime timestamp_ntz")
    records = spark.createDataFrame(
        [("srt", None, "2-1", day, 1, None), ("srt", None, "3-1", old, 2, None), ("deny", "4-1-1", None, None, None, None),
         ("capture", None, "5-1", old, 2, None), ("capture", None, "6-1", old, 2, None), ("pavement", "7-1-1", None, day, 2, None),
         ("pavement", "9-1-1", None, old, 2, None), ("planned", "10-1-1", None, None, None, None),
         ("planned", None, "11-1", None, None, None), ("component", None, None, None, None, " 12-1-1-4")],
        "record_kind string, smp_id string, system_id string, test_date date, con_phase_lookup_uid int, component_id string") \
        .selectExpr("*", "'structure' AS component_kind", "'REM' AS lifecycle_status", "CAST(NULL AS string) AS plug_status")

    def left(df):
        return sorted(int(r.site_id.split("-")[0]) for r in df.collect())

    def run(**switches):
        return left(fieldwork.unmonitored(sites, deployments, wells, records, day, **switches))

    assert run() == [6, 9, 10, 11, 12, 13]
    assert run(exclude_planned=True) == [6, 9, 12, 13]
    assert run(postcon_only=True) == [2, 6, 9, 10, 11, 12, 13]
    active = fieldwork.unmonitored_active(sites, deployments, wells, records, day)
    assert left(active) == [6, 9, 10, 11, 13]
    assert left(active.where("monitored_in_system")) == [13]
