"""Removal of passages that occur in several documents, by content-defined cuts.

A gear hash rolls over the lower-cased words of each text, joined by one space,
and cuts it where the hash says so, at word starts only.  Cuts depend on the
words before them, so a passage is cut alike wherever it stands, however its
lines are broken, and an insertion moves none of the later cuts.
At every cut, the run of words that starts there is compared by digest over the
whole corpus.  The first document that holds a run keeps it, and others lose it.
So all words of a removed run stand in one earlier document, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.staging import free_name
from stormlake.llm.words import Words, blocks, find_words, mix

CUT_BITS = 2            # a cut at every fourth word on average
MIN_REPEATED_WORDS = 20  # shortest passage that is removed
GEAR = (mix(np.arange(7001, 7257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
GEAR[65:91] = GEAR[97:123]  # A-Z count as a-z


def find_cuts(data: np.ndarray, words: Words) -> np.ndarray:
    """Words that follow a cut; the first word of each text is one.

    The gear hash ``h = (h << 1) + gear[byte]`` of 16 bits covers the last 16 bytes of the
    words joined by one space; it is summed in four doubling steps instead of byte by byte.
    """
    sizes = words.end - words.start + 1
    begin = np.cumsum(sizes) - sizes
    joined = data.take(np.repeat(words.start - begin, sizes) + np.arange(sizes.sum()), mode="clip") if len(sizes) else data[:0]
    joined[begin + sizes - 1] = 0x20
    rolled = GEAR[joined]
    for shift in (1, 2, 4, 8):
        longer = rolled.copy()
        longer[shift:] += rolled[:-shift] << np.uint16(shift)
        rolled = longer
    cut = rolled[begin - 1] >> np.uint16(16 - CUT_BITS) == 0
    counts = np.diff(words.first)
    starts = words.first[:-1][counts > 0]
    cut &= begin - np.repeat(begin[starts], counts[counts > 0]) >= 16  # the hash needs 16 bytes of the same text
    cut[starts] = True
    return np.flatnonzero(cut)


def run_digests(docs: DataFrame, size: int) -> DataFrame:
    """Digests of the runs of ``size`` words at the cuts and the end of each text: ``doc_id, start`` (number of the first word), ``digest``."""
    places = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, stop, data, offsets in blocks(batch.column("text")):
                words = find_words(data, offsets)
                last = words.first[1:] - size
                at = np.union1d(find_cuts(data, words), last[last >= words.first[:-1]])
                text = np.searchsorted(words.first, at, "right") - 1
                whole = at <= last[text]
                at, text = at[whole], text[whole]
                digests = np.zeros(len(at), np.uint64)
                for k, place in enumerate(places):
                    digests += words.hashes[at + k] * place
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[row:stop][text].astype(np.int64)), pa.array((at - words.first[text]).astype(np.int32)),
                    pa.array(mix(digests).view(np.int64))], names=["doc_id", "start", "digest"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(cut, "doc_id long, start int, digest long")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_REPEATED_WORDS) -> DataFrame:
    """Rewrite ``text`` without repeated passages and add ``n_removed_words``; all other columns stay.

    A run of ``min_words`` words is removed if a document with a smaller id holds it too; longer
    passages are covered by such runs.  So one document keeps every passage.  Repeats inside
    one document stay, and rows that repeat an id count as one document.  The words at either
    end of a passage may remain, up to the nearest cut.  Null texts stay null; rows with a
    null id are kept unchanged.  An input column ``n_removed_words`` is replaced.
    """
    name = free_name(docs, "repeats")
    runs = run_digests(docs, min_words)
    owners = runs.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").drop("last")
    repeats = runs.join(owners, "digest").where("doc_id > owner").groupBy("doc_id").agg(F.collect_set("start").alias(name))
    marked = docs.withColumn("n_removed_words", F.lit(0).cast("long")).join(repeats, "doc_id", "left")
    marked = marked.select(*[c for c in docs.columns if c != "n_removed_words"], "n_removed_words", name)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, texts, counts = batch.column(name), batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i in np.flatnonzero(repeats.is_valid().to_numpy(zero_copy_only=False)):
                for _, _, data, offsets in blocks(batch.column("text").slice(i, 1)):
                    words = find_words(data, offsets)
                    starts = np.sort(repeats[i].values.to_numpy())
                    starts = starts[starts + min_words <= len(words.start)]  # rows of one id may have different texts
                    change = np.zeros(len(words.start) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + min_words, -1)
                    again = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
                    edges, kept, done = np.flatnonzero(np.diff(again)), [], 0
                    for a, b in zip(edges[::2], edges[1::2]):
                        kept.append(data[done:words.start[a]].tobytes())
                        done = words.start[b] if b < len(words.start) else len(data)
                        counts[i] += b - a
                    if counts[i]:
                        texts[i] = b"".join([*kept, data[done:].tobytes()]).decode()
            out = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.schema.field("text").type))
            out = out.set_column(batch.schema.get_field_index("n_removed_words"), "n_removed_words", pa.array(counts))
            yield out.drop_columns([name])

    return marked.mapInArrow(rewrite, marked.drop(name).schema)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the documents table without repeated passages: ``doc_id, text, n_removed_words``."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
