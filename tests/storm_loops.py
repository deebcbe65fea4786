"""Plain loops over design records and level readings, for comparison."""

import datetime as dt

DESIGN = ("storage_depth_ft", "storage_volume_ft3", "orifice_diam_in", "lined")


def design_versions(records):
    """Validity periods of design records, one record after the other."""
    versions, current = [], {}
    for r in sorted(records, key=lambda r: (r.recorded_at, r.record_uid)):
        old = current.get(r.ow_uid)
        if old and all(old["row"][c] == r[c] for c in DESIGN):
            continue
        day, start = r.recorded_at.date(), dt.date(2001, 1, 1)
        if old:
            old["end"] = day
            start = start if r.old_stays_valid is None else day if r.old_stays_valid else old["start"]
        current[r.ow_uid] = {"well": r.ow_uid, "uid": r.record_uid, "at": r.recorded_at, "start": start, "end": dt.date(9999, 12, 31), "row": r}
        versions.append(current[r.ow_uid])
    return versions


def drain_time(levels, storm_end):
    """Hours from the storm's end until the level is back at its first value; ``levels`` is in order of time."""
    top = max(level for _, level in levels)
    since = max(storm_end, next(at for at, level in levels if level == top))
    return next(((at - storm_end).total_seconds() / 3600 for at, level in levels if at >= since and level <= levels[0][1]), None)
