"""Benchmark decontamination: find test n-grams in training texts, then drop documents or spans.

The normalised n-grams of the test items go to every task as a hash set.  A
task hashes all word windows of its texts, looks them up and compares each hit
word by word.  A large benchmark is taken in slices of bounded size, one pass
over the texts for each; what a pass finds is written before the next begins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.staging import stage
from stormlake.llm.words import NOT_ALPHANUMERIC, blocks, find_words, full_windows

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SLICE_BYTES = 2 << 20  # benchmark text that is sent to the tasks at a time; its windows take about 90 times that
FILTER_BITS = 22
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
HITS = "struct<n_words:long,hits:array<struct<start:int,end:int>>,items:array<long>>"


def _normal(text: bytes) -> bytes:
    return b" ".join(WORD.findall(text.lower()))


def _item_windows(items: list[tuple[int | None, str]]) -> dict[int, dict[int, tuple[bytes, set]]]:
    """Window length -> hash -> (normalised words, items)."""
    found: dict[int, dict[int, tuple[bytes, set]]] = defaultdict(dict)
    for item, text in items:
        words = WORD.findall(text.encode().lower())
        size = min(WINDOW_WORDS, len(words))
        if not size:
            continue
        joined = [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
        data = np.frombuffer(b" ".join(words), np.uint8)
        hashes, _ = full_windows(find_words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC), size)
        for h, run in zip(hashes.tolist(), joined):
            found[size].setdefault(h, (run, set()))[1].add(item)
    return dict(found)


def _spans(covered: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``found``: the number of words, the hit word spans ``[start, end)`` and the items that occur.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased.
    A window is 13 consecutive words of an item, or all words of a shorter one; every word inside an
    occurrence is hit.  Null and empty texts have no words and no hits.  Items without an id
    mark words but are not listed.  All columns and rows of ``docs`` are kept; one named
    ``found`` is replaced.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    slices = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES + 1
    docs = docs.withColumn("found", F.lit(None).cast(HITS))
    schema = docs.schema
    for k in range(slices):
        docs = stage(docs, "benchmark-hits") if k else docs  # passes that run together would hold all slices
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k) if slices > 1 else items
        wanted = docs.sparkSession.sparkContext.broadcast(_item_windows([(r.item_id, r.text) for r in part.toLocalIterator()]))

        def search(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            sets = {size: (np.array(sorted(runs), np.uint64), runs) for size, runs in wanted.value.items()}
            sieves = {}
            for size, (hashes, _) in sets.items():
                sieves[size] = np.zeros(1 << FILTER_BITS, bool)
                sieves[size][hashes >> np.uint64(64 - FILTER_BITS)] = True
            for batch in batches:
                earlier = batch.column("found").to_pylist()
                out = []
                for row, stop, data, offsets in blocks(batch.column("text")):
                    words = find_words(data, offsets, NOT_ALPHANUMERIC)
                    covered, listed = np.zeros(len(words.start) + 1, np.int64), defaultdict(set)
                    for size, (_, runs) in sets.items():
                        hashes, at = full_windows(words, size)
                        for i in np.flatnonzero(sieves[size][hashes >> np.uint64(64 - FILTER_BITS)]):
                            run = runs.get(int(hashes[i]))
                            w = at[i]
                            if run and _normal(data[words.start[w]:words.end[w + size - 1]].tobytes()) == run[0]:
                                covered[w] += 1
                                covered[w + size] -= 1
                                listed[int(np.searchsorted(words.first, w, "right")) - 1] |= run[1]
                    hit = np.cumsum(covered)[:-1] > 0
                    for t, (i, j) in enumerate(zip(words.first[:-1], words.first[1:])):
                        own, names = hit[i:j], listed.get(t, set())
                        if old := earlier[row + t]:
                            own = own.copy()
                            for span in old["hits"]:
                                own[span["start"]:span["end"]] = True
                            names = names | set(old["items"])
                        out.append({"n_words": int(j - i), "items": sorted(names - {None}),
                                    "hits": [{"start": a, "end": b} for a, b in _spans(own)] if own.any() else []})
                column = pa.array(out, batch.schema.field("found").type)
                yield batch.set_column(batch.schema.get_field_index("found"), "found", column)

        docs = docs.mapInArrow(search, schema)
    return docs


def n_hit() -> Column:
    """Number of hit words in ``found``."""
    return F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated() -> Column:
    """Whether hit words make up enough of the text."""
    return (n_hit() > 0) & (n_hit() * 100 >= F.col("found.n_words") * MIN_HIT_PERCENT)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that are not contaminated, as they are."""
    return find_benchmark_words(docs, benchmark).where(~is_contaminated()).drop("found")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit words, items and verdict of every document of the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_words(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_sort(F.transform("found.items", lambda x: x.cast("string")))
    return found.select("doc_id", "found.n_words", n_hit().alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
