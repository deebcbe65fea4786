"""Phrases of words that belong together, counted over a prefix-free parse of the corpus.

Texts are cut into chunks wherever a pair of words triggers it, so equal passages
give equal chunks wherever they stand.  Chunks overlap by the words that a phrase
starting in one can reach into the next.  The distinct chunks form a dictionary
with their frequencies; phrases are counted inside it, weighted, and each belongs
to the chunk that its first word is part of.

Counting goes in two passes.  The first counts hashes of words and word pairs and
marks the frequent ones in a bitmap of fixed size.  The second counts the actual
phrases whose words and pairs are all marked.  A mark too many costs time, not
correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlake.llm.staging import stage
from stormlake.llm.words import blocks, find_words, full_windows, mix

MAX_WORDS = 3
MIN_COUNT = 10
MAX_SHARE_PERCENT = 50
TOP = 2000
CHUNK_WORDS = 32  # words between two cuts, on average
BITMAP_BITS = 1 << 27  # 16 MB of marks, however large the corpus
GRAMS_AT_ONCE = 1 << 20
RANK_GROUPS = 256

ENDS = np.zeros(256, bool)  # bytes between two pieces
ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BREAKS = ENDS.copy()  # bytes between two words
BREAKS[[0x20, 0x09]] = True


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(x) for x in langs.to_pylist()], np.uint64)


def parse(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Chunks of whole texts: ``lang, chunk, own``; the first ``own`` words belong to the chunk."""
    langs = batch.column("lang")
    for row, stop, data, offsets in blocks(batch.column("text")):
        words = find_words(data, offsets, BREAKS)
        pairs, at = full_windows(words, 2)
        cuts = np.unique(np.concatenate([words.first[:-1][np.diff(words.first) > 0], at[pairs % np.uint64(CHUNK_WORDS) == 0]]))
        text = np.searchsorted(words.first, cuts, "right") - 1
        until = np.minimum(np.append(cuts[1:], len(words.start)), words.first[text + 1])
        last = np.minimum(until + MAX_WORDS - 1, words.first[text + 1]) - 1
        whole = data.tobytes()
        chunks = [whole[a:b].lower() for a, b in zip(words.start[cuts], words.end[last])]
        yield pa.RecordBatch.from_arrays(
            [langs.slice(row, stop - row).take(pa.array(text)), pa.array(chunks, pa.binary()).cast(pa.string()), pa.array(until - cuts, pa.int64())],
            names=["lang", "chunk", "own"])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """``lang, chunk, own, n``: every distinct chunk of a language and how often the parse holds it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from parse(batch)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "lang string, chunk string, own long").groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


def _grams(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per block of chunks: bytes, words, language and weight per word, and how long a phrase from each word can get."""
    langs, own, n = _lang_hashes(batch.column("lang")), *(batch.column(c).to_numpy() for c in ("own", "n"))
    for row, stop, data, offsets in blocks(batch.column("chunk")):
        words = find_words(data, offsets, BREAKS)
        counts = np.diff(words.first)
        chunk = np.repeat(np.arange(row, stop), counts)
        place = np.arange(len(words.start)) - np.repeat(words.first[:-1], counts)
        # A phrase stays inside a piece: no end may stand between its words.
        ends = np.concatenate([[0], np.cumsum(ENDS[data])])[words.start]
        piece = np.flatnonzero(np.concatenate([[True], (ends[1:] != ends[:-1]) | (chunk[1:] != chunk[:-1]), [True]])) if len(chunk) else np.zeros(1, int)
        room = np.repeat(piece[1:], np.diff(piece)) - np.arange(len(chunk))
        yield data, words, langs[chunk], n[chunk], np.where(place < own[chunk], np.minimum(room, MAX_WORDS), 0), room


def _keys(words, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word, and of the pair that it starts, within its language."""
    single = mix(words.hashes ^ langs)
    return single, mix(single * np.uint64(3) + np.append(single[1:], np.zeros(min(1, len(single)), np.uint64)))


def _sum_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
    return keys[first], np.add.reduceat(n, first) if len(keys) else n


def frequent_marks(chunks: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """Bitmap in which the hashes of all words and pairs found ``min_count`` times or more are set."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> pa.RecordBatch:
            keys, n = _sum_by_key(np.concatenate([k for k, _ in held]), np.concatenate([m for _, m in held]))
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        held = []
        for batch in batches:
            for _, words, langs, n, reach, _ in _grams(batch):
                single, pairs = _keys(words, langs)
                held += [(single[reach > 0], n[reach > 0]), (pairs[reach > 1], n[reach > 1])]
                if sum(len(k) for k, _ in held) > GRAMS_AT_ONCE:
                    yield merged()
                    held = []
        if held:
            yield merged()

    counts = chunks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    place = F.pmod("key", F.lit(bits))
    # At most bits / 64 rows reach the driver, whatever the corpus holds.
    marks = counts.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[marks.column("at").to_numpy()] = marks.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _marked(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = keys.view(np.int64) % (len(bitmap) * 64)
    return (bitmap[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def phrase_counts(chunks: DataFrame, min_count: int = MIN_COUNT, bits: int = BITMAP_BITS) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of 1 to 3 words that occur ``min_count`` times or more."""
    spark = chunks.sparkSession
    shared = spark.sparkContext.broadcast(frequent_marks(chunks, min_count, bits))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = {xxhash.xxh64_intdigest(x): x for x in batch.column("lang").unique().to_pylist()}
            for data, words, langs, n, reach, room in _grams(batch):
                single, pairs = (_marked(keys, shared.value) for keys in _keys(words, langs))
                pairs &= room > 1
                whole = data.tobytes()
                # Codes stand for the words themselves, so different words never mix.
                encoded = pa.array([whole[a:b] for a, b in zip(words.start, words.end)], pa.binary()).dictionary_encode()
                spelled, codes = encoded.dictionary.to_pylist(), np.append(encoded.indices.to_numpy(), [0] * MAX_WORDS).astype(np.int64)
                wide = [pairs if k == 0 else np.append(pairs[k:], np.zeros(min(k, len(pairs)), bool)) for k in range(MAX_WORDS - 1)]
                for size in range(1, MAX_WORDS + 1):
                    fits = (reach >= size) & (single if size == 1 else np.logical_and.reduce(wide[:size - 1]))
                    at = np.flatnonzero(fits)
                    rows = np.column_stack([langs[at].view(np.int64), *(codes[at + k] for k in range(size))])
                    order = np.lexsort(rows.T)
                    rows, weights = rows[order], n[at][order]
                    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))[:len(rows)]
                    if not len(first):
                        continue
                    found = rows[first].tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array([names[r[0] % (1 << 64)] for r in found], pa.string()),
                        pa.array([b" ".join([spelled[c] for c in r[1:]]) for r in found], pa.binary()).cast(pa.string()),
                        pa.array(np.full(len(found), size, np.int32)), pa.array(np.add.reduceat(weights, first))],
                        names=["lang", "phrase", "size", "n"])

    return chunks.mapInArrow(count, "lang string, phrase string, size int, n long") \
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def score_phrases(counts: DataFrame, max_share_percent: int = MAX_SHARE_PERCENT) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of phrases of two words or more that no longer one accounts for.

    ``counts`` holds every frequent phrase and all parts of it.  A phrase is cut in two where the score, millionths of
    a * a / (l * r), is lowest, ties at the earliest cut.  It goes if a longer phrase around it is found
    ``max_share_percent`` as often or more.  Exact for up to 10 ** 16 occurrences.
    """
    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .select("*", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    known = lambda name, value: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(value))
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), exact("l") * exact("r"))
    lowest = cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Shorter phrases inside longer ones, with the count of the most frequent.
    lengths = F.filter(F.sequence(F.lit(2), F.greatest(F.col("size") - 1, F.lit(2))), lambda n: n < F.col("size"))
    inner = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n))))
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return lowest.join(around, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * max_share_percent)) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, bits: int = BITMAP_BITS) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language.  Ranks go by score, count
    and phrase.  A-Z count as lower case.  Null texts are empty, null languages ``und``; other columns are
    ignored.  An empty table gives an empty result.
    """
    chunks = stage(chunk_dictionary(docs), "chunks")
    counts = stage(phrase_counts(chunks, min_count, bits), "phrases")
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("total"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of every group first, so that no language is ranked in one task as a whole.
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    best = score_phrases(counts).withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language of the documents table."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
