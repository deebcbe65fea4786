"""Parsers for raw sensor exports: well export lines and barometric logger files.

Both arrive as text.  Well exports are one row per CSV line (the loader reads
every file of a folder in one scan), logger files as a binary file listing
(``path, modification_time, length, content``, the shape of Spark's
``binaryFile`` source).  Parsing is column expressions only, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlake.functions.ids import normalize_path, parse_asset_ids, path_folder
from stormlake.functions.time import MONTH_FIRST, parse_timestamp, snap_timestamp


def export_file_ids(lines: DataFrame) -> DataFrame:
    """``file_path, smp_id, ow_suffix`` for every distinct export file.

    Ids come from the path, so they are parsed once per file rather than once
    per line; the distinct step combines map-side.
    """
    site, suffix = parse_asset_ids("file_path")
    return lines.select("file_path").distinct().select("file_path", site.alias("smp_id"), suffix.alias("ow_suffix"))


def parse_well_lines(lines: DataFrame, snap: str = "round") -> DataFrame:
    """Parse export lines into ``file_path, line_no, dtime, value_ft``.

    The first comma field is the year-first time on the fixed UTC-5 logger
    clock (with or without seconds); the last field is the value in feet.
    Lines whose time or value does not parse (headers, junk, 'NA', empty) are
    dropped.  ``snap='round'`` rounds times to the nearest minute (halves up);
    ``snap='fix59'`` only moves ``:59`` stamps up one second; ``'none'`` keeps
    the parsed time.
    """
    clock = F.substring_index(F.col("line"), ",", 1)
    ts = fixed_offset_instant(clock, shaped=True)
    raw_value = F.trim(F.substring_index(F.col("line"), ",", -1)).try_cast("decimal(20,8)")
    value = F.round(raw_value, 4).try_cast("decimal(8,4)")
    parsed = (lines.where(is_year_first(clock))
              .select("file_path", "line_no", ts.alias("_ts"), value.alias("value_ft")))
    return (parsed.where(F.col("_ts").isNotNull() & F.col("value_ft").isNotNull())
            .select("file_path", "line_no", snap_timestamp(F.col("_ts"), snap).alias("dtime"), "value_ft"))


# A line break may follow the seconds, but not text that ends with the minutes.
YEAR_FIRST_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}$|\z)"


def is_year_first(text) -> F.Column:
    """True for year-first clock text, with or without seconds; surrounding blanks do not count."""
    return F.trim(text).rlike(YEAR_FIRST_TEXT)


def fixed_offset_instant(text, offset: str = "-05:00", shaped: bool = False) -> F.Column:
    """Year-first clock text (with or without seconds) on a fixed UTC offset, as an instant.

    The shape is checked by a pattern, then Spark's own string-to-timestamp
    cast reads it on the session's UTC clock and the offset is taken off.  That is much cheaper
    than a formatter, or than a zone at the end of every text; text of any other shape gives NULL.
    ``shaped`` leaves the check out, for rows that :func:`is_year_first` has already filtered.
    """
    ts = F.trim(text).try_cast("timestamp") - F.expr(f"INTERVAL '{offset}' HOUR TO MINUTE")
    return ts if shaped else F.when(is_year_first(text), ts)


def logger_file_listing(files: DataFrame) -> DataFrame:
    """Qualifying logger files with normalized path, owner folder and content MD5.

    A file qualifies when its normalized path (slashes, lower case) ends in
    ``.csv`` and no folder on the way is named ``old``.  The owner is the
    ``owner`` column where the files carry one, else the folder after the first one.  The listing carries no file content beyond
    what parsing needs.  Both the stored listing and Spark's ``binaryFile``
    source (``modificationTime``) are accepted.
    """
    if "modificationTime" in files.columns:
        files = files.withColumnRenamed("modificationTime", "modification_time")
    path = normalize_path("path")
    folders = F.split(path, "/")
    in_old = F.array_contains(F.slice(folders, 1, F.greatest(F.size(folders) - 1, F.lit(1))), "old") & \
        (F.size(folders) > 1)
    owner = F.col("owner") if "owner" in files.columns else path_folder("path", 2)
    return (files.select(path.alias("file_path"), owner.alias("owner"),
                         F.md5(F.col("content")).alias("md5"), F.col("length"), F.col("content"),
                         F.col("modification_time"))
            .where(F.col("file_path").endswith(".csv") & ~in_old))


def parse_logger_content(listing: DataFrame) -> DataFrame:
    """Samples of logger files: ``file_path, owner, md5, line_no, dtime, baro_psi, temp_f``.

    Each file has a title line and a header line, then rows whose fields 2 to
    4 are the month-first time on the fixed UTC-5 clock, the pressure in psi
    and the temperature in F.  Rows missing any of the three, or that do not
    parse (the title and header among them), are dropped.
    """
    lines = listing.select("file_path", "owner", "md5", F.posexplode(
        F.split(F.decode(F.col("content"), "UTF-8"), "\r?\n")).alias("line_no", "line"))
    fields = F.split(F.col("line"), ",")
    ts = parse_timestamp(F.element_at(fields, 2), MONTH_FIRST)
    psi = F.round(F.trim(F.element_at(fields, 3)).try_cast("decimal(20,8)"), 4).try_cast("decimal(6,4)")
    temp = F.round(F.trim(F.element_at(fields, 4)).try_cast("decimal(20,8)"), 4).try_cast("decimal(8,4)")
    out = lines.where(F.size(fields) >= 4).select(
        "file_path", "owner", "md5", "line_no", ts.alias("dtime"), psi.alias("baro_psi"), temp.alias("temp_f"))
    return out.where(F.col("dtime").isNotNull() & F.col("baro_psi").isNotNull() & F.col("temp_f").isNotNull())
