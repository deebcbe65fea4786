"""Phrase mining against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from stormlake.llm import phrases


def mine(rows, top, min_count=10):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if a < min_count or len(phrase) < 2:
                continue
            around = max([n for other, n in f.items() if len(other) > len(phrase) and n >= min_count and phrase in (other[:2], other[1:])], default=0)
            if 100 * around >= 50 * a:
                continue
            score, _, l, r = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["a", "b", "New", "york", "city", "é", "ß", "Öl", "x-y", "42", "the", "of", "zz\x0bq", "u\x00v", "🙂"]
    out = [(None, "en"), ("", "en"), (" .,\n", None), ("a " * 5000, "de"), ("a b. " * 40, None), ("only, single; words!", "xx"), ("É é É é", "en")]
    passage = " ".join(rng.choice(vocabulary) for _ in range(300))
    for _ in range(120):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", "", ".", ",", "\n", "\t"]) for _ in range(rng.randrange(120))]
        out.append((" ".join(words) + rng.choice(["", " " + passage, " " + passage[:700]]), rng.choice(["en", "fr", None])))
    return out + out[20:40]


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_phrases_equal_plain_counting(spark, rows, bits):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, chunk string, n int")
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, top=60, bits=bits).collect())
    assert got == mine(rows, 60)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 10 ** 12 + 7, 10 ** 12 + 11, 10 ** 12 + 9
    counts = spark.createDataFrame([("en", "p q", 2, a), ("en", "p", 1, l), ("en", "q", 1, r)], "lang string, phrase string, size int, n long")
    assert phrases.score_phrases(counts).first().score == 10 ** 6 * a * a // (l * r)


def test_equal_passages_share_chunks(spark, rows):
    docs = spark.createDataFrame([(rows[50][0], "en")] * 9, "text string, lang string")
    assert {r.n for r in phrases.chunk_dictionary(docs).collect()} <= {9, 18, 27}


def test_empty_table(empty):
    assert phrases.mine_phrases(empty("text string, lang string")).collect() == []
