"""Byte-level BPE encoding and decoding of whole texts.

A long text is split into overlapping chunks, which are cut into pre-tokens
independently.  Two neighbours are stitched at the first boundary in their
overlap that both found.  The pieces between the stitches are then encoded side
by side, each as if the whole text had been read.  Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.words import blocks, row_runs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
BLOCK_IDS = 1 << 20  # token ids that are decoded at a time
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pieces(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
    """Cut a text where the pre-tokens of overlapping chunks meet.

    A stitch follows a character that is not white space: no look-ahead of the pattern can then reach across it.
    If an overlap holds no such boundary, the two chunks stay one piece.
    """
    split = regex.compile(PATTERN)
    cuts, start = [0], chunk
    while start + overlap < len(text):
        left = {m.end() for m in split.finditer(text, max(cuts[-1], start - overlap), start + overlap)}
        right = (m.end() for m in split.finditer(text, start, start + 2 * overlap))
        meet = next((p for p in right if p in left and p < start + overlap and not text[p - 1].isspace() and text[p].isspace()), None)
        if meet:
            cuts.append(meet)
        start += chunk
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to all columns of ``docs``.

    Null and empty texts have no tokens.  Strings of special tokens are ordinary text.  An input column ``ids`` is replaced.
    """
    docs = docs.withColumn("ids", F.array().cast("array<int>"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            column = batch.schema.get_field_index("ids")
            # Token ids take many times the memory of their text while they are Python numbers.
            for row, stop, _, _ in blocks(batch.column("text")):
                part, ids = batch.slice(row, stop - row), [np.zeros(0, np.int32)]
                for text in part.column("text").to_pylist():
                    if text and len(text) > CHUNK_CHARS:
                        coded = coder.encode_ordinary_batch(pieces(text), num_threads=2)
                        ids.append(np.concatenate([np.array(piece, np.int32) for piece in coded]))
                    else:
                        ids.append(np.array(coder.encode_ordinary(text or ""), np.int32))
                lists = pa.ListArray.from_arrays(np.cumsum([len(i) for i in ids], dtype=np.int32), np.concatenate(ids))
                yield part.set_column(column, batch.schema.field("ids"), lists.cast(batch.schema.field("ids").type))

    return docs.mapInArrow(run, docs.schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``, to all columns; null ids give null.  An input column ``decoded`` is replaced.

    An id outside the vocabulary stops the job.
    """
    encoded = encoded.withColumn("decoded", F.lit(None).cast("binary"))
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank = {rank: token for token, rank in shared.value.items()}
        tokens = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.large_binary())
        for batch in batches:
            column = batch.schema.get_field_index("decoded")
            lengths = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            for row, stop in row_runs(ends, BLOCK_IDS):
                part = batch.slice(row, stop - row)
                ids = part.column("ids")
                joined = tokens.take(ids.flatten())
                if joined.null_count:
                    raise ValueError("a token id is not in the vocabulary")
                # The bytes of all tokens already lie in a row: only the bounds of the texts are needed.
                _, bounds, data = joined.buffers()
                bounds = np.frombuffer(bounds, np.int64)[ends[row:stop + 1] - ends[row]] if len(joined) else np.zeros(stop - row + 1, np.int64)
                texts = pa.Array.from_buffers(pa.large_binary(), stop - row, [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])
                texts = pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.large_binary()))
                yield part.set_column(column, batch.schema.field("decoded"), texts.cast(batch.schema.field("decoded").type))

    return encoded.mapInArrow(run, encoded.schema)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return decode(encode(docs.select("doc_id", "text"), ranks).drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the documents table; the rank file lies in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
