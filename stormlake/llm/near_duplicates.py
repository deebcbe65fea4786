"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes its set of five-word shingles and a signature of minimum
hashes.  The signature is read in several orders.  In each order, texts that
share a prefix lie together and become candidates.  Where a region is crowded,
a longer prefix joins most of its texts first; those it leaves out are then
compared with the whole region, block by block.  Candidates that hang together
are compared on their full shingle sets, so no estimate decides a link.

Equal sets are one member from the start, whatever their number.  A candidate
group is compared in blocks of bounded size, each pair of blocks in a task of
its own; a task returns a spanning tree of the links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.graph import components
from stormlake.llm.staging import stage
from stormlake.llm.words import blocks, find_words, mix, windows

SHINGLE_WORDS = 5
MIN_PERCENT = 85
HASHES = 128        # minimum hashes in a signature
ORDERS = 16         # orders in which signatures are sorted
DEPTHS = (4, 8, 16)  # prefix lengths: the first one everywhere, the others to join most of a crowded region early
CROWD = 2048        # members of a region, or of a block of a crowded region, that are compared in one piece
SLACK = 0.2         # how far below the threshold an estimate may lie for a candidate
BLOCK_SHINGLES = 1_500_000
BLOCK_MEMBERS = 1500

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_high long, set_low long, sketch binary, regions array<array<long>>"


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, set digest, one-byte sketch and prefix hashes of every document.

    A null or wordless text has size 0 and no digest, sketch or regions.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        places = mix(np.arange(5001, 5001 + DEPTHS[-1], dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column("text")):
                hashes, _, first = windows(find_words(data, offsets), SHINGLE_WORDS)
                sets = [np.unique(hashes[i:j]) for i, j in zip(first[:-1], first[1:])]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                values = np.concatenate([*sets, np.zeros(0, np.uint64)])
                starts = (np.cumsum(sizes) - sizes)[full]
                least = np.empty((len(full), HASHES), np.uint64)
                digests = np.zeros((len(full), 2), np.uint64)
                if len(full):
                    for k, factor in enumerate(factors):
                        least[:, k] = np.minimum.reduceat(values * factor, starts)
                    digests[:, 0] = np.add.reduceat(mix(values ^ factors[0]), starts)
                    digests[:, 1] = np.add.reduceat(mix(values ^ factors[1]), starts)
                least = mix(least)
                regions = np.empty((len(full), ORDERS, len(DEPTHS)), np.uint64)
                for t in range(ORDERS):
                    order = (np.arange(DEPTHS[-1]) + t * (HASHES // ORDERS)) % HASHES
                    prefix = np.cumsum(least[:, order] * places, axis=1)
                    for d, depth in enumerate(DEPTHS):
                        regions[:, t, d] = mix(prefix[:, depth - 1] + factors[t])
                filled = np.zeros(stop - row, bool)
                filled[full] = True
                at = np.cumsum(filled) - 1
                sketches = least.astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, stop - row).cast(pa.int64()),
                    pa.array(sizes),
                    pa.array([int(digests[at[i], 0].view(np.int64)) if ok else None for i, ok in enumerate(filled)], pa.int64()),
                    pa.array([int(digests[at[i], 1].view(np.int64)) if ok else None for i, ok in enumerate(filled)], pa.int64()),
                    pa.array([sketches[at[i]].tobytes() if ok else None for i, ok in enumerate(filled)], pa.binary()),
                    pa.array([list(regions[at[i]].view(np.int64)) if ok else None for i, ok in enumerate(filled)],
                             pa.list_(pa.list_(pa.int64()))),
                ], names=["doc_id", "n_shingles", "set_high", "set_low", "sketch", "regions"])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURE_SCHEMA)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of one key after another, from batches sorted by the keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and last != [c[0] for c in columns]
        bounds = [0, *np.flatnonzero(change), batch.num_rows]
        for i, j in zip(bounds[:-1], bounds[1:]):
            if change[i] and held:
                yield pa.Table.from_batches(held)
                held = []
            if j > i:
                held.append(batch.slice(i, j - i))
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def _spanning(rows: int, partners) -> Iterator[tuple[int, int]]:
    """A spanning forest of a graph on ``range(rows)``; ``partners(i, rest)`` marks the neighbours of i in ``rest``."""
    rest = np.arange(rows)
    while len(rest) > 1:
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            i = frontier.pop()
            near = partners(i, rest)
            for j in rest[near]:
                yield i, int(j)
            frontier.extend(int(j) for j in rest[near])
            rest = rest[~near]


def candidate_groups(members: DataFrame, min_percent: int) -> DataFrame:
    """(node, component) of the members that may have a partner.

    ``members`` holds one row of ``signatures`` per distinct shingle set.
    """
    spread = members.select("doc_id", F.explode("regions").alias("region"))
    placed = spread.select("doc_id", *[F.col("region")[i].alias(f"at{d}") for i, d in enumerate(DEPTHS)])
    sizes = [placed.groupBy(f"at{d}").agg(F.count("*").alias(f"n{d}")).where(f"n{d} > 1") for d in DEPTHS[:2]]
    shared = stage(placed.join(sizes[0], f"at{DEPTHS[0]}"), "regions")
    crowded = shared.where(F.col(f"n{DEPTHS[0]}") > CROWD).join(sizes[1], f"at{DEPTHS[1]}")
    compared = shared.where(F.col(f"n{DEPTHS[0]}") <= CROWD).select("doc_id", F.col(f"at{DEPTHS[0]}").alias("region")) \
        .unionByName(crowded.where(F.col(f"n{DEPTHS[1]}") <= CROWD).select("doc_id", F.col(f"at{DEPTHS[1]}").alias("region")))
    # Texts that agree on the longest prefix are candidates without an estimate.
    alike = crowded.where(F.col(f"n{DEPTHS[1]}") > CROWD)
    alike = alike.join(alike.groupBy(f"at{DEPTHS[2]}").agg(F.min("doc_id").alias("b")), f"at{DEPTHS[2]}") \
        .select(F.col("doc_id").alias("a"), "b")
    rows = compared.join(members.select("doc_id", "n_shingles", "sketch"), "doc_id")
    edges = rows.repartition("region").sortWithinPartitions("region") \
        .mapInArrow(lambda batches: _neighbours(batches, ["region"], min_percent), "a long, b long")
    joined = components(edges.unionByName(alike))

    crowds = shared.where(F.col(f"n{DEPTHS[0]}") > CROWD).select("doc_id", F.col(f"at{DEPTHS[0]}").alias("region"))
    if crowds.isEmpty():
        return joined
    joined = stage(joined, "joined")
    rest = _compare_crowds(crowds, joined, members, min_percent)
    return components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))


def _compare_crowds(crowds: DataFrame, joined: DataFrame, members: DataFrame, min_percent: int) -> DataFrame:
    """Edges between the texts of each crowded region that ``joined`` has not connected.

    The largest connected part of a region needs no comparison within itself.  All other
    members, the outsiders, meet every member: blocks of outsiders and blocks of the whole
    region are paired, and each pair is compared on its own.
    """
    parts = crowds.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("region", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    parts = stage(parts, "crowds")
    regions = parts.groupBy("region", "part").agg(F.count("*").alias("n")).groupBy("region") \
        .agg(F.max(F.struct("n", "part")).alias("largest"), F.sum("n").alias("n")).where("largest.n < n") \
        .select("region", F.col("largest.part").alias("main"), F.ceil(F.col("n") / CROWD).alias("n_i"),
                F.ceil((F.col("n") - F.col("largest.n")) / CROWD).alias("n_j"))
    dealt = parts.join(regions, "region")

    def paired(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select("region", "doc_id", "part", F.lit(own == "j").alias("outside"), F.pmod(F.xxhash64("doc_id"), f"n_{own}").alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"n_{other}") - 1)).alias(other))

    pairs = paired(dealt, "i", "j").unionByName(paired(dealt.where("part <> main"), "j", "i"))
    keys = ["region", "i", "j"]
    return pairs.join(members.select("doc_id", "n_shingles", "sketch"), "doc_id").repartition(*keys).sortWithinPartitions(*keys) \
        .mapInArrow(lambda batches: _neighbours(batches, keys, min_percent), "a long, b long")


def _neighbours(batches: Iterator[pa.RecordBatch], keys: list[str], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning forest of the likely links within each group of rows.

    With a column ``outside``, only outsiders and others are compared, and rows of one ``part`` count as linked.
    """
    least = (min_percent / 100 - SLACK) * HASHES
    found: list[tuple[int, int]] = []
    for group in _groups(batches, keys):
        if group.num_rows < 2:
            continue
        ids, sizes = group.column("doc_id").to_numpy(), group.column("n_shingles").to_numpy()
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
        split = "outside" in group.column_names
        outside = group.column("outside").to_numpy() if split else None
        part = group.column("part").to_numpy() if split else ids

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            fits = np.minimum(sizes[rest], sizes[i]) * 100 >= min_percent * np.maximum(sizes[rest], sizes[i])
            if split:
                fits &= (outside[rest] != outside[i]) & (part[rest] != part[i])
            fits[fits] = (sketches[rest[fits]] == sketches[i]).sum(axis=1) >= least
            return fits | (part[rest] == part[i]) if split else fits

        found += [(int(part[i]), int(part[j])) for i, j in _spanning(len(ids), near) if part[i] != part[j]]
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])
            found = []
    if found:
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])


def _links(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the texts of each block pair, confirmed on full shingle sets, as a spanning forest."""
    found: list[dict] = []
    for group in _groups(batches, ["component", "i", "j"]):
        ids, sets = group.column("doc_id").to_numpy(), []
        for batch in group.to_batches():
            for _, _, data, offsets in blocks(batch.column("text")):
                hashes, _, first = windows(find_words(data, offsets), SHINGLE_WORDS)
                sets += [np.unique(hashes[i:j]) for i, j in zip(first[:-1], first[1:])]
        sizes = np.array([len(s) for s in sets])
        # Sorted once, with the member beside each shingle; only shingles of two members or more count.
        member = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
        shingle = np.concatenate(sets)
        sets.clear()
        order = np.argsort(shingle)
        shingle, member = shingle[order], member[order]
        del order
        equal = np.concatenate([[False], shingle[1:] == shingle[:-1], [False]])
        common = equal[1:] | equal[:-1]
        number = np.cumsum(~equal[:-1][common], dtype=np.int32) - 1
        shingle, member = number, member[common]
        n = len(sizes)
        both = np.zeros((n, n), np.float32)
        step = max(64, 8_000_000 // n)
        for low in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, step):
            i, j = np.searchsorted(shingle, [low, low + step])
            held = np.zeros((n, min(step, int(shingle[-1]) + 1 - low)), np.float32)
            held[member[i:j], shingle[i:j] - low] = 1
            both += held @ held.T

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            shared = both[i, rest].astype(np.int64)
            return 100 * shared >= min_percent * (sizes[i] + sizes[rest] - shared)

        found += [{"a": int(ids[i]), "b": int(ids[j])} for i, j in _spanning(n, linked)]
        if len(found) > 10_000:
            yield pa.RecordBatch.from_pylist(found)
            found = []
    if found:
        yield pa.RecordBatch.from_pylist(found)


def near_duplicate_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Set size and group of every document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Two documents are
    linked when their shingle sets overlap by ``min_percent`` of their union or more; a
    group is what links connect, named by its smallest ``doc_id``, whose document is kept.
    A text of one to four words is one shingle.  Null, empty and blank texts have no
    shingles and no partner.  Rows that repeat an id share its group.  A null id is
    linked with nothing and kept.  Other columns are not read.
    """
    signed = stage(signatures(docs), "signatures")
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stage(filled.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("member"), F.count("*").alias("n")), "sets")
    members = filled.join(classes.select(F.col("member").alias("doc_id"), "set_high", "set_low"),
                          ["doc_id", "set_high", "set_low"], "left_semi")
    groups = candidate_groups(members, min_percent)

    chosen = stage(groups.join(members.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "candidates")
    blocked = chosen.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_MEMBERS)).alias("n_blocks"))
    dealt = chosen.join(blocked, "component").select(
        F.col("node").alias("doc_id"), "component", "n_blocks", F.pmod(F.xxhash64("node"), "n_blocks").alias("own"))
    pairs = dealt.select("doc_id", "component", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other")) \
        .select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    # Candidates grow with the corpus, so they are not broadcast at any size.
    texts = docs.select("doc_id", "text").join(pairs.hint("merge"), "doc_id")
    links = texts.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j") \
        .mapInArrow(lambda batches: _links(batches, min_percent), "a long, b long")

    same_set = filled.join(classes.where("n > 1"), ["set_high", "set_low"]).select(F.col("doc_id").alias("a"), F.col("member").alias("b"))
    found = components(links.unionByName(same_set))
    return signed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
