"""All stages over a small corpus made up for this test."""

import base64
import random
import pytest
from stormlake.llm import line_quality, repeated_passages

WORDS = [f"term{i}" for i in range(3000)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("clean", [line_quality.clean_documents, repeated_passages.remove_repeated_passages])
def test_stages_keep_columns_with_clashing_names(spark, clean):
    text = prose(random.Random(7), 80)
    docs = spark.createDataFrame([(1, text, "a", "b", "c")], "doc_id long, text string, clean_text string, repeats string, kept string")
    assert clean(docs).select(docs.columns).collect() == docs.collect()


def test_passing_texts_are_those_the_measures_keep(spark):
    rng = random.Random(8)
    rows = [(0, None), (1, ""), (2, prose(rng, 49)), (3, prose(rng, 50))]
    for repeats in range(0, 40):
        phrase = prose(rng, 3)  # from no repeated words to nearly all
        rows.append((10 + repeats, f"{phrase} " * repeats + prose(rng, 60 - repeats)))
    for lost in range(0, 60, 3):  # around the share of text that failing lines may take
        rows.append((100 + lost, prose(rng, 60) + "\n" + "|| menu " * lost + "\n" + "tail of the page\x0b\tends\r\n"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    q = docs.select("doc_id", line_quality.quality(docs["text"]).alias("q")).collect()
    want = {r.doc_id: r.q.clean_text if r.q.kept else None for r in q}
    assert {r.doc_id: r.passed for r in docs.select("doc_id", line_quality.passing_text(docs["text"]).alias("passed")).collect()} == want
    assert {i for i, text in want.items() if text is None} > {0, 1, 2, 49, 157} and want[3] and want[103] and want[15]
