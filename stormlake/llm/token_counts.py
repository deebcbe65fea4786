"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary entries that end at each
character, and a dynamic program carries the best score with its number of
pieces.  Ties go to the piece that starts first, as in the tokenizer itself.
Each distinct word is counted once per task and looked up afterwards.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from stormlake.llm.words import blocks, find_words

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000  # distinct words a task remembers before it starts anew


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model with log-probabilities that fall with their rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -math.log(rank + 2)) for rank, i in enumerate(plain)]


def build_automaton(vocabulary: list[tuple[str, float]]) -> tuple[ahocorasick.Automaton, float]:
    """Automaton over the pieces, and the score of an unknown character."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    return automaton, min(score for _, score in vocabulary) - UNKNOWN_PENALTY


def count_pieces(word: str, automaton: ahocorasick.Automaton, unknown: float) -> int:
    """Number of pieces on the best path through ``word``; unknown characters in a row are one piece."""
    score, count, open_unknown = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1), [False] * (len(word) + 1)
    matches = automaton.iter(word)
    end, found = next(matches, (len(word), None))
    for i in range(1, len(word) + 1):
        single = False
        while end == i - 1:  # longest first
            length, piece_score = found
            single |= length == 1
            total = score[i - length] + piece_score
            if total > score[i]:
                score[i], count[i], open_unknown[i] = total, count[i - length] + 1, False
            end, found = next(matches, (len(word), None))
        if not single and score[i - 1] + unknown > score[i]:
            score[i], count[i], open_unknown[i] = score[i - 1] + unknown, count[i - 1] + (not open_unknown[i - 1]), True
    return count[-1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row.

    Words are runs of anything but ASCII white space and are tokenized one by one, with the
    mark of a word start before them.  Null and empty texts have no tokens.  Repeated rows are
    counted alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, unknown = build_automaton(shared.value)
        known: dict[int, int] = {}
        for batch in batches:
            for row, stop, data, offsets in blocks(batch.column("text")):
                words = find_words(data, offsets, fold=False)
                hashes, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
                if len(known) > CACHED_WORDS:
                    known.clear()
                sizes = np.empty(len(hashes), np.int64)
                for k, (h, w) in enumerate(zip(hashes.tolist(), first)):
                    if h not in known:
                        word = data[words.start[w]:words.end[w]].tobytes().decode()
                        known[h] = count_pieces(WORD_START + word, automaton, unknown)
                    sizes[k] = known[h]
                sums = np.concatenate([[0], np.cumsum(sizes[back])])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, stop - row).cast(pa.int64()), pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(np.diff(sums[words.first]))], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table; the model lies in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
