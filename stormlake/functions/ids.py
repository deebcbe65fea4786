"""Site, system and well identifiers.

Public sites are ``n-n-n``; a component adds ``-n``; a system is a site
without its last ``-n``.  Private sites are five digits.  Wells carry a suffix
of two letters and a digit (OW1-OW9 level wells, GW1-GW5 and CW1 groundwater).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A public id (three dash-separated numbers) or a private five-digit id, each a
# whole run of digits and dashes.
SITE_ID = r"(?<![\d-])(\d+-\d+-\d+|\d{5})(?![\d-])"
# The id followed by a well suffix after an underscore or a space.
SITE_AND_SUFFIX = SITE_ID + r"(?:[_ ]([A-Za-z]{2}\d))?"
PUBLIC_SITE = r"^\d+-\d+-\d+$"
PUBLIC_ID = r"^\d+-\d+-\d+(-\d+)?$"
GROUNDWATER_PREFIXES = ("GW", "CW")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_asset_ids(path) -> tuple[Column, Column]:
    """Site id and upper-cased well suffix named by a file path.

    The last id in the path wins (that of the file name); the suffix must
    follow it directly.  Either is NULL when absent.  A greedy ``.*`` before
    the id makes one regex match find the last id; it runs on the file name
    first (short), and on the whole path only when the name holds no id.
    """
    p = _c(path)
    last = r"^.*" + SITE_AND_SUFFIX
    name = F.substring_index(F.translate(p, "\\", "/"), "/", -1)
    in_name = F.regexp_extract(name, last, 1) != ""
    src = F.when(in_name, name).otherwise(p)
    site = F.nullif(F.regexp_extract(src, last, 1), F.lit(""))
    suffix = F.nullif(F.upper(F.regexp_extract(src, last, 2)), F.lit(""))
    return site, suffix


def series_of_suffix(suffix) -> Column:
    """'groundwater' for GW and CW wells, 'level' for the others."""
    s = F.upper(_c(suffix))
    return F.when(s.startswith("GW") | s.startswith("CW"), F.lit("groundwater")).otherwise(F.lit("level"))


def is_public_site(site) -> Column:
    """True for public ``n-n-n`` ids, false for other ids, NULL for NULL."""
    return _c(site).rlike(PUBLIC_SITE)


def system_of_site(site) -> Column:
    """System id of a public site (drop the last ``-n``); NULL for other ids."""
    return F.when(_c(site).rlike(PUBLIC_SITE), F.regexp_extract(_c(site), r"^(\d+-\d+)-\d+$", 1))


def system_or_private(site) -> Column:
    """System id of a public site, or the id itself for a private site."""
    return F.when(_c(site).rlike(PUBLIC_SITE), system_of_site(site)).otherwise(_c(site))


def id_hierarchy(raw) -> dict[str, Column]:
    """Clean a raw site id into component, site and system levels.

    Returns columns ``clean_id`` (without any white space), ``valid`` (not NULL, not empty, no
    letter), ``is_public`` (``n-n-n`` optionally ``-n``), ``site_id`` (leading
    ``n-n-n`` of a public id, the id itself for other valid ids, else NULL) and
    ``system_id`` (site without its last ``-n`` for public ids).
    """
    clean = F.regexp_replace(_c(raw), r"\s+", "")
    valid = F.coalesce(clean.isNotNull() & (clean != "") & ~clean.rlike("[A-Za-z]"), F.lit(False))
    public = F.coalesce(valid & clean.rlike(PUBLIC_ID), F.lit(False))
    site = (F.when(public, F.regexp_extract(clean, r"^(\d+-\d+-\d+)", 1))
            .when(valid, clean))
    system = F.when(public, F.regexp_extract(clean, r"^(\d+-\d+)-\d+", 1))
    return {"clean_id": clean, "valid": valid, "is_public": public, "site_id": site, "system_id": system}


def normalize_path(path, from_root: str | None = None, to_root: str | None = None) -> Column:
    """Backslashes to slashes, lower case, and an optional root swap."""
    p = F.lower(F.regexp_replace(_c(path), r"\\", "/"))
    if from_root is not None:
        root = from_root.replace("\\", "/").lower()
        p = F.when(p.startswith(root),
                   F.concat(F.lit(to_root or ""), F.substring(p, len(root) + 1, 1 << 20))).otherwise(p)
    return p


def path_folder(path, index: int) -> Column:
    """The ``index``-th part (1-based) of a normalized path; NULL where the path is shorter."""
    return F.try_element_at(F.split(normalize_path(path), "/"), F.lit(index))


def parent_and_file(path) -> Column:
    """A ``parent/file`` label for a path."""
    parts = F.split(normalize_path(path), "/")
    return F.concat_ws("/", F.try_element_at(parts, F.lit(-2)), F.try_element_at(parts, F.lit(-1)))


def year_month_of_name(name) -> Column:
    """``YYYY-MM`` of a file name that starts with ``YYYYMM`` or ``YYYY-MM``."""
    m = F.regexp_extract(_c(name), r"(\d{4})-?(\d{2})", 0)
    return F.when(m != "", F.concat(F.substring(F.regexp_replace(m, "-", ""), 1, 4), F.lit("-"),
                                    F.substring(F.regexp_replace(m, "-", ""), 5, 2)))
