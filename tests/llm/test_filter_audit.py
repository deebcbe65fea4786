"""Filter audit against a plain loop over all orders of the filters."""

import itertools
import random
import re
from collections import defaultdict

import pytest
from stormlake.llm import filter_audit

WORDS = [f"w{i}" for i in range(60)]


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if failed}


def audit(docs, labels):
    """Expected rows as {(part, order, step): counts}; ``docs`` holds (doc_id, text, lang)."""
    smallest = defaultdict(list)
    for doc_id, text, _ in docs:
        if doc_id is not None:
            smallest[text or ""].append(doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        failed = fails(text) | ({"E"} if doc_id is not None and min(smallest[text]) < doc_id else set())
        parts[lang or ""].append((failed, *(any(x[k] == 1 for x in labels if x[0] == doc_id) for k in (1, 2))))
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    out = {}
    for part, rows in parts.items():
        shapley = defaultdict(int)
        for order in orders:
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[name] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), sum(name in r[0] for r in rows) - len(removed), sum(r[0] == {name} for r in rows),
                    sum(r[1] for r in removed), sum(r[2] for r in removed)]
        for order in orders:
            for step, name in enumerate(order, 1):
                out[part, order, step].append(shapley[name])
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    docs = [(1, None, "en"), (2, "", None), (3, " \n", ""), (4, "é" * 400, "fr"), (5, "#" + "A" * 9, "fr")]
    for i in range(10, 90):
        n = rng.choice([20, 199, 200, 260])
        pool = WORDS[:rng.choice([3, 60])] if rng.random() < 0.5 else [f"v{k}" for k in range(900)]
        text = " ".join(rng.choice(pool) for _ in range(n)) + rng.choice(["", "", " | ", " ABCDEFGHIJ" * 12])
        docs += [(i, text, rng.choice(["en", "de"]))] + [(200 - i, text, "en")] * (i % 5 == 0)
    docs += [docs[9], (docs[12][0], docs[12][1], "fr"), (None, docs[12][1], "en"), (None, "no id", "en")]
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 200, 3)] + [(12, 1, 1), (300, 1, 1), (15, None, None)]
    return docs, labels


def test_audit_equals_a_loop_over_all_orders(spark, rows):
    docs, labels = rows
    table = spark.createDataFrame([(*d, "x", True) for d in docs], "doc_id long, text string, lang string, mask string, first boolean")
    got = filter_audit.audit_filters(filter_audit.document_failures(
        table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    want = audit(docs, labels)
    assert len(got) == len(want) == 120 * 5 * 4
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want


def test_swaps_visit_every_order():
    for n in range(1, 7):
        order, seen = list(range(n)), set()
        for place in [*filter_audit.adjacent_swaps(n), None]:
            seen.add(tuple(order))
            if place is not None:
                order[place], order[place + 1] = order[place + 1], order[place]
        assert len(seen) == len(filter_audit.adjacent_swaps(n)) + 1 == len(list(itertools.permutations(range(n))))


def test_empty_table_has_no_parts(empty):
    docs, labels = empty("doc_id long, text string, lang string"), empty("doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.document_failures(docs, labels)).count() == 0
