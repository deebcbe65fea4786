"""How document filters interact: what every order of them removes, step by step.

Each document is reduced to the set of filters it fails.  The sets are counted per
part of the corpus, and each part's counts become a decision diagram: a level per
filter, a branch for passing and one for failing, and the counts below every node.
Swapping neighbouring levels leads from one order of the filters to the next, so
all orders are visited with small changes.  In each, the path of documents that
pass everything tells what every step removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.staging import stage
from stormlake.llm.words import blocks, find_words

# A: too few words.  B: too few different words.  C: too many capitals.  D: odd symbols.  E: copy of another document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "#$%&*|"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


class Diagram:
    """Counts of documents by the filters they fail, as a shared decision diagram.

    A node is a number; node 0 holds no documents.  Equal subdiagrams are stored once.
    """

    def __init__(self, order: str, counts: dict[tuple[bool, ...], tuple[int, ...]], width: int):
        """``counts`` maps the failures, in the order of the filters, to ``width`` sums."""
        self.order = list(order)
        self.sums = [(0,) * width]
        self.branches = [(0, 0)]
        self.known: dict[tuple, int] = {}
        self.root = self._build(list(counts.items()), 0)

    def _node(self, key: tuple, sums: tuple[int, ...], branches: tuple[int, int]) -> int:
        if key not in self.known:
            self.known[key] = len(self.sums)
            self.sums.append(sums)
            self.branches.append(branches)
        return self.known[key]

    def _branch(self, passed: int, failed: int) -> int:
        if not (passed or failed):
            return 0
        sums = tuple(a + b for a, b in zip(self.sums[passed], self.sums[failed]))
        return self._node((passed, failed), sums, (passed, failed))

    def _build(self, rows: list, level: int) -> int:
        if not rows:
            return 0
        if level == len(self.order):
            sums = tuple(map(sum, zip(*(s for _, s in rows))))
            return self._node(("leaf", sums), sums, (0, 0))
        return self._branch(*(self._build([r for r in rows if r[0][level] == side], level + 1) for side in (False, True)))

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and below it."""
        done = {0: 0}

        def moved(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.branches[node]
                if depth < level:
                    done[node] = self._branch(moved(passed, depth + 1), moved(failed, depth + 1))
                else:
                    (both, second), (first, neither) = self.branches[passed], self.branches[failed]
                    done[node] = self._branch(self._branch(both, first), self._branch(second, neither))
            return done[node]

        self.root = moved(self.root, 0)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Filter, kept and removed sums of every step along the path that passes all filters."""
        node = self.root
        for name in self.order:
            node, failed = self.branches[node]
            yield name, self.sums[node], self.sums[failed]


def adjacent_swaps(n: int) -> list[int]:
    """Places whose swap with the next one leads through all orders of ``n`` items."""
    if n < 2:
        return []
    places = []
    for turn, inner in enumerate([*adjacent_swaps(n - 1), None]):
        # The last item walks from one end to the other, then the others make one swap.
        places += range(n - 1) if turn % 2 else range(n - 2, -1, -1)
        if inner is not None:
            places.append(inner + (turn % 2 == 0))
    return places


def audit_part(filters: str, counts: dict[tuple[bool, ...], tuple[int, ...]]) -> list[tuple]:
    """(order, step, *COUNTS) for all orders; ``counts`` has sums of documents, good and toxic ones."""
    diagram = Diagram(filters, counts, 3)
    rows, failing, alone, removed_in_all = [], {}, {}, dict.fromkeys(filters, 0)
    for place in [*adjacent_swaps(len(filters)), None]:
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((order, step, name, kept[0], removed))
            removed_in_all[name] += removed[0]
            if step == 1:
                failing[name] = removed[0]
            if step == len(filters):
                alone[name] = removed[0]
        if place is not None:
            diagram.swap(place)
    return [(order, step, kept, removed[0], failing[name] - removed[0], alone[name], removed[1], removed[2], removed_in_all[name])
            for order, step, name, kept, removed in rows]


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every order of ``filters`` removes, per part.

    ``failures`` has a row per document: ``part`` string, ``mask`` int (bit i is set if the
    i-th filter fails), ``good`` and ``toxic`` boolean.  Null parts count as the empty one, null
    masks as no failure, null labels as false.  Each part has a row per order and step, zeros included: part,
    filter_order, step and the counts kept (after the step), removed, redundant (failing, but removed
    earlier), unique_fails (failing no other filter), good_lost, toxic_lost and shapley
    (removed by this filter, summed over all orders).  An empty table has no parts.
    """
    counts = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("mask", F.lit(0)).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        sums = {tuple(bool(mask >> i & 1) for i in range(len(filters))): (int(n), int(good), int(toxic))
                for mask, n, good, toxic in zip(part["mask"], part["n"], part["good"], part["toxic"])}
        out = pd.DataFrame(audit_part(filters, sums), columns=["filter_order", "step", *COUNTS])
        out.insert(0, "part", part["part"].iloc[0])
        return out

    # At most a row per mask reaches one call.
    return counts.groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])


def text_failures(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Failures of filters A to D as bits, and a digest, for every text; null counts as empty."""
    masks, digests = [np.zeros(0, np.int32)], []
    symbols = np.zeros(256, bool)
    symbols[[ord(c) for c in SYMBOLS]] = True
    for _, _, data, offsets in blocks(texts):
        words = find_words(data, offsets, fold=False)
        n_words = np.diff(words.first)
        distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])])
        capitals = _per_text((data >= 65) & (data <= 90), offsets)
        points = _per_text((data & 0xC0) != 0x80, offsets)
        fails = [n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words,
                 100 * capitals > MAX_CAPITAL_PERCENT * points, _per_text(symbols[data], offsets) > 0]
        masks.append(sum(f.astype(np.int32) << i for i, f in enumerate(fails)))
        whole = data.tobytes()
        digests += [hashlib.sha256(whole[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
    return np.concatenate(masks), digests


def document_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, mask, good, toxic`` of every row of ``docs``, the input of ``audit_filters``.

    The last filter fails texts that a smaller ``doc_id`` holds too, anywhere in the table.  Rows
    that share an id are no copies of each other; a row without an id is no copy of any and none of it.  A
    document is good or toxic if any of its labels says so.  Other columns are ignored.
    """
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = text_failures(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                names=["doc_id", "part", "mask", "digest"])

    measured = stage(docs.select(F.col("doc_id").cast("long"), F.col(part).cast("string").alias("part"), "text").mapInArrow(
        measure, "doc_id long, part string, mask int, digest binary"), "filter-failures")
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return measured.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left") \
        .select("part", F.col("mask").bitwiseOR(copy).alias("mask"), "good", "toxic")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five document filters over the documents table, per language."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(document_failures(docs, labels))
