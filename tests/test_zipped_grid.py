"""Monthly radar archives, made up for these tests."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from stormlake.sources.files import ROWS_AT_ONCE, read_zipped_grid


@pytest.fixture()
def archives(scratch):
    lines = {"2023-01": ROWS_AT_ONCE * 2 + 1, "2023-02": 3, "2023-03": 0, "2023-04": 2}
    for month, n in lines.items():
        with zipfile.ZipFile(os.path.join(scratch, f"{month}.zip"), "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr(month.replace("-", "") + ".csv", "".join(f"{month}-01 00:15:00,EST,{i},0.01\n" for i in range(n)))
    return scratch


def counts(rows):
    return {r.archive: (r.n, r.cells) for r in rows.groupBy("archive").agg(
        F.count("*").alias("n"), F.countDistinct("radar_uid").alias("cells")).collect()}


def test_archives_are_read_whole(spark, archives):
    whole = ROWS_AT_ONCE * 2 + 1
    assert counts(read_zipped_grid(spark, archives)) == {"2023-01": (whole, whole), "2023-02": (3, 3), "2023-04": (2, 2)}


def test_other_months_are_not_opened(spark, archives):
    # Not a real archive: opening it would fail.
    with open(os.path.join(archives, "2022-12.zip"), "w") as f:
        f.write("broken on purpose")
    rows = read_zipped_grid(spark, archives, first_month="2023-02", last_month="2023-04")
    assert counts(rows) == {"2023-02": (3, 3), "2023-04": (2, 2)}
    assert counts(read_zipped_grid(spark, archives, first_month="2023-02", last_month="2023-03")) == {"2023-02": (3, 3)}
