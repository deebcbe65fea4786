"""File sources: listing files under owner folders, and reading zipped monthly radar archives."""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.functions.ids import normalize_path

RADAR_ROW_SCHEMA = "archive string, dtime_raw string, tzone string, radar_uid bigint, rainfall_in double"
ROWS_AT_ONCE = 100_000


def discover_files(spark: SparkSession, roots: dict[str, str], include: str = r"\.csv$",
                   exclude: str | None = r"(^|/)old(/|$)", recursive: bool = True,
                   with_content: bool = False) -> DataFrame:
    """Files under each owner's root folder, as a listing tagged with the owner.

    Matching is on the normalized path (slashes, lower case): ``include`` must
    match, ``exclude`` must not.  The file content is only read when
    ``with_content`` is set; otherwise Spark prunes it from the scan.
    """
    frames = []
    for owner, root in roots.items():
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
                   .load(root))
        cols = [F.col("path"), F.col("modificationTime").alias("modification_time"), F.col("length")]
        if with_content:
            cols.append(F.col("content"))
        frames.append(listing.select(*cols, F.lit(owner).alias("owner")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    norm = normalize_path("path")
    cond = norm.rlike(include)
    if exclude:
        cond = cond & ~norm.rlike(exclude)
    return out.where(cond)


def _unzip_months(batches):
    # Each archive YYYY-MM.zip holds YYYYMM.csv without a header:
    # civil time, EST/EDT label, cell id, depth in inches.
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            archive = name[:-4] if name.lower().endswith(".zip") else name
            member = archive.replace("-", "") + ".csv"
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                names = {n.rsplit("/", 1)[-1].lower(): n for n in z.namelist()}
                if member.lower() not in names:
                    continue
                if not z.getinfo(names[member.lower()]).file_size:
                    continue
                # Unzipped in pieces, so that a task never holds a whole month.
                with z.open(names[member.lower()]) as f:
                    for rows in pd.read_csv(f, header=None, names=["dtime_raw", "tzone", "radar_uid", "rainfall_in"],
                                            dtype={"dtime_raw": str, "tzone": str}, chunksize=ROWS_AT_ONCE):
                        rows.insert(0, "archive", archive)
                        yield rows.astype({"radar_uid": "int64", "rainfall_in": "float64"})


def read_zipped_grid(spark: SparkSession, archive_root: str, cells: DataFrame | None = None,
                     first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Rows of monthly radar archives (``YYYY-MM.zip`` holding ``YYYYMM.csv``), optionally only listed cells.

    Archives are listed with the ``binaryFile`` source and unzipped on the
    executors piece by piece; the rows then go through the same import as
    radar rows read any other way.  With ``first_month`` or ``last_month``
    (``YYYY-MM``, both included) archives of other months are not opened.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(archive_root))
    # A condition on the file's name is settled from the listing, before any content is read.
    if first_month:
        files = files.where(F.col("_metadata.file_name") >= first_month)
    if last_month:
        files = files.where(F.col("_metadata.file_name") <= f"{last_month}.zip")
    files = files.select("path", "content")
    rows = files.mapInPandas(_unzip_months, RADAR_ROW_SCHEMA)
    if cells is not None:
        rows = rows.join(cells.select("radar_uid").distinct(), "radar_uid", "left_semi")
    return rows
