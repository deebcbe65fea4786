"""Operators on small corpora made up for these tests, compared with brute-force versions."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter
import pytest
from stormlake.llm import (
    byte_bpe, decontamination, license_scan, line_quality, main_text, near_duplicates, repeated_passages, shards, token_counts,
    url_rules,
)

SCHEMA = "doc_id long, text string, component_id string, bucket string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text):
    w = words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


@pytest.fixture(scope="module")
def texts():
    """Near copies with growing distance, exact copies, nulls, blanks, very long and very short texts."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(150)]
    out = [None, "", "  \n\t ", "one", "One", "a b c d", "é ü ß " * 30, " ".join(rng.choice(WORDS) for _ in range(20_000)), "x" * 5000]
    for edits in list(range(0, 12)) * 4:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        out.append(" ".join(copy))
    out += [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(20)]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other", "other", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None), rows[20]], SCHEMA)


def all_pairs_groups(sets, min_percent=85):
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= min_percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = all_pairs_groups(sets)
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_crowded_regions_lose_no_links(spark, monkeypatch):
    """Letters made from one template, each with its own names in it."""
    monkeypatch.setattr(near_duplicates, "CROWD", 4)
    rng = random.Random(11)
    base = [rng.choice(WORDS) for _ in range(200)]
    texts = {}
    for i in range(120):
        texts[i] = " ".join(f"name{i}" if k in (50, 120, 180) else w for k, w in enumerate(base))
    group = all_pairs_groups({i: shingles(t) for i, t in texts.items()})
    assert set(group.values()) == {0}
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == group


def test_line_quality_measures(docs, texts):
    for r in docs.select("doc_id", line_quality.quality(docs["text"]).alias("q")).where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id] or ""
        w, hit = words(text), set()
        times = Counter(zip(w, w[1:], w[2:]))
        for i, run in enumerate(zip(w, w[1:], w[2:])):
            hit |= {i, i + 1, i + 2} if times[run] > 1 else set()
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.q.n_words, r.q.word_chars, r.q.n_repeat_words, r.q.n_dup_lines) == (
            len(w), sum(map(len, w)), len(hit), len(lines) - len(set(lines)))
        assert r.q.base_failed == (len(w) < 50 or 2 * len(hit) > len(w))


def test_failing_lines_go_and_losing_documents_too(spark):
    rng = random.Random(1)
    prose = "\n".join(" ".join(rng.choice(WORDS) for _ in range(15)) + "." for _ in range(8))
    menu = " | ".join(rng.choice(WORDS) for _ in range(15))
    rows = [(1, prose, 0), (2, f"{menu}\n{prose}", 0), (3, "\n".join([menu] * 2 + [menu[::-1]] * 6 + [prose]), 0), (4, None, 0)]
    kept = {r.doc_id: r for r in line_quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert set(kept) == {1, 2}
    assert kept[1].text == kept[2].text == prose and kept[2].n_chars == len(prose)


def test_shards_hold_every_row_once(docs):
    placed = shards.shuffle_into_shards(docs, n_shards=3, bucket_bytes=20_000)
    rows = placed.collect()
    assert Counter(r.text for r in rows) == Counter(r.text for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert placed.columns == [*docs.columns, "shard", "slot"]


def test_shards_repeat_for_other_partitions_and_spread_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(shards, "COPIES_PER_TASK", 70)
    rows = [(i, f"text {i}") for i in range(2000)] + [(None, "same")] * 1000 + [(7, None)] * 2
    table = spark.createDataFrame(rows, "id long, text string")
    placed = [{(r.shard, r.slot): (r.id, r.text) for r in shards.shuffle_into_shards(table.repartition(n), n_shards=4, bucket_bytes=4000).collect()}
              for n in (3, 7)]
    assert placed[0] == placed[1] and Counter(placed[0].values()) == Counter(rows)
    same = Counter(shard for (shard, _), row in placed[0].items() if row[1] == "same")
    assert min(same.values()) > 150 and len(same) == 4


def test_benchmark_words(spark, docs, texts):
    items = {1: " ".join(texts[9].split()[20:60]), 2: "W3, w4", 3: None, 4: "", 5: texts[9].upper()[40:200]}
    found = decontamination.find_benchmark_words(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    runs = {}
    for item, text in items.items():
        w = pattern.findall((text or "").lower())
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            runs.setdefault(tuple(w[i:i + n]), set()).add(item)
    for r in found.where("doc_id IS NOT NULL").collect():
        w, hit, names = pattern.findall((texts[r.doc_id] or "").lower()), set(), set()
        for n in {len(k) for k in runs}:
            for i in range(len(w) - n + 1):
                if own := runs.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    names |= own
        assert {i for a, b in r.found.hits for i in range(a, b)} == hit
        assert (r.found.n_words, set(r.found.items)) == (len(w), names)


def test_benchmark_slices_give_the_same_hits(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(i, texts[i]) for i in range(9, 14)], "item_id long, text string")
    whole = decontamination.find_benchmark_words(docs, items).select("doc_id", "found").collect()
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 1000)
    sliced = decontamination.find_benchmark_words(docs, items).select("doc_id", "found").collect()
    assert sorted(map(str, whole)) == sorted(map(str, sliced))


def test_repeated_passage_stays_in_one_document(spark):
    rng = random.Random(2)
    own = lambda n: " ".join(f"u{rng.random()}" for _ in range(n))
    passage = own(80)
    texts = [(i, f"{own(30)} {passage} {own(30)}", "x") for i in range(6)] + [(7, None, "x"), (8, "", "x"), (None, passage, "x"), (9, own(50), "x")]
    out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string, chunk string")).collect()}
    before = {i: t for i, t, _ in texts}
    assert all(out[i].text == before[i] for i in (0, 7, 8, None, 9))
    for i in range(1, 6):
        left = set(out[i].text.split())
        assert len(left & set(passage.split())) < 40
        assert set(before[i].split()) - set(passage.split()) - left == set() or out[i].n_removed_words <= 90


def test_repeated_passages_in_other_lines_and_capitals(spark):
    rng = random.Random(4)
    own = lambda n: [f"u{rng.random()}" for _ in range(n)]
    texts = []
    for i in range(0, 60, 3):
        passage = [rng.choice(WORDS) for _ in range(100)]
        forms = " ".join(passage), "\r\n".join(" ".join(passage[k:k + 7]) for k in range(0, 100, 7)), "  ".join(passage).upper()
        texts += [(i + k, " ".join([*own(20), form, *own(20)])) for k, form in enumerate(forms)]
    for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        assert r.n_removed_words == 0 if r.doc_id % 3 == 0 else 60 <= r.n_removed_words <= 100


def test_only_passages_of_one_earlier_document_go(spark):
    """Every short run of the last text stands in some earlier text, but no long one."""
    rng = random.Random(6)
    text = [rng.choice(WORDS) for _ in range(120)]
    parts = [" ".join([f"a{i}", *text[i:i + 16], f"b{i}"]) for i in range(105)]
    docs = spark.createDataFrame([*enumerate(parts), (500, " ".join(text))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}[500] == " ".join(text)


def test_bpe_round_trip_equals_the_library(docs, texts):
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).where("doc_id IS NOT NULL").collect():
        assert r.ids == coder.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_decoding_of_null_and_empty_ids(spark):
    ranks = {b"a": 0, b"bc": 1}
    rows = spark.createDataFrame([(1, [0, 1]), (2, None), (3, []), (4, [1])], "doc_id long, ids array<int>").coalesce(1)
    got = {r.doc_id: r.decoded for r in byte_bpe.decode(rows, ranks).collect()}
    assert got == {1: b"abc", 2: None, 3: b"", 4: b"bc"}


def test_stitched_pieces_encode_like_the_whole_text():
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    coder = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(60):
        text = "".join(rng.choice(["don't", "we'll", " ", "  ", "\n", " \n\t", "12", "é", "!!", " ?", "'", "word", " "]) for _ in range(800))
        parts = byte_bpe.pieces(text, chunk=200, overlap=30)
        assert len(parts) > 3 and "".join(parts) == text
        assert [i for p in parts for i in coder.encode_ordinary(p)] == coder.encode_ordinary(text)


def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models
    vocabulary = [("▁", -2.0), ("w", -1.0), ("1", -1.0), ("2", -1.0), ("12", -2.0), ("▁w", -3.0), ("w1", -2.0), ("x", -3.0), ("xx", -6.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    for r in token_counts.count_tokens(docs, vocabulary).where("doc_id IS NOT NULL").collect():
        assert r.n_tokens == sum(len(tokenizer.encode("▁" + w).ids) for w in words(texts[r.doc_id]))


def test_license_notices(spark):
    notice = license_scan.TEMPLATES["MIT"][1]
    filler = " ".join(WORDS)
    rows = [(1, f"{filler} {notice} {filler}"), (2, notice.replace("charge", "fee").upper()), (3, filler), (4, None), (5, "MIT License"),
            (6, "Released under the MIT License.\nLicensed under CC BY-NC 4.0.")]
    found = {r.doc_id: [x.id for x in r.licenses] for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "MIT"]}


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
           "Software Foundation; either version {} of the License, or (at your option) any later version.")
    opening = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
               "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
               "following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    gpl = [gnu.format("General Public License", v) for v in (2, 3, 4)]
    cases = [
        (gpl[0], ["GPL-2.0"]), (gpl[1], ["GPL-3.0"]), (gpl[2], []), (f"{gpl[0]}\n{gpl[1]}", ["GPL-2.0", "GPL-3.0"]),
        (gnu.format("Affero General Public License", 3), ["AGPL-3.0"]), (gnu.format("Lesser General Public License", 3), ["LGPL-3.0"]),
        (gnu.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        (opening + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR", ["BSD-2-Clause"]),
        (opening + "3. Neither the name of the copyright holder nor the names of its contributors may be used", ["BSD-3-Clause"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
         "the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [x.id for x in r.licenses] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: ids for i, (_, ids) in enumerate(cases)}


def test_main_text(spark):
    page = ("<html><body><header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>Cookies</div>{0}"
            "<section class='comments'>Nice!</section><footer>&copy; x</footer></body></html>")
    block = "<div class='tagline'><p>Same on every page</p></div>"
    rows = [(i, "http://a.org/x", page.format(f"{block}<div><p>Text {i} &amp; more<p>last  {i}</div>")) for i in range(8)]
    rows += [(20, "http://b.org/", page.format(f"<article><h1>T</h1>{block}<script>1</script>a<br>b<form>no</form></article>")), (21, None, None), (22, "x", "")]
    out = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [out[i] for i in range(8)] == [f"Text {i} & more\n\nlast {i}" for i in range(8)]
    assert (out[20], out[21], out[22]) == ("T\n\nSame on every page\n\na b", "", "")


def main_texts(spark, pages):
    rows = [(i, "http://a.org/x", page) for i, page in enumerate(pages)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(out, key=lambda r: r.page_id)]


def test_recurring_blocks_inside_articles_are_template(spark):
    offer = "<div class='box7'><p>Get our letter every week</p></div>"
    pages = [f"<body><{tag}><p>Start {i}</p>{offer}<p>End {i}</p></{tag}></body>" for tag in ("article", "main") for i in range(6)]
    assert main_texts(spark, pages) == [f"Start {i}\n\nEnd {i}" for _ in range(2) for i in range(6)]


def test_all_articles_outside_asides_are_joined(spark):
    long = "A long remark of a reader. " * 20
    pages = ["<main><article>One</article><p>between</p><article><header>Two</header><article>inner</article></article></main>",
             f"<article>Text</article><section class='comments'><article>{long}</article></section>",
             f"<main><p>Text</p><aside><article>{long}</article></aside></main>"]
    assert main_texts(spark, pages) == ["One\n\nTwo\n\ninner", "Text", "Text"]


def test_url_verdicts(spark):
    urls = ["https://Www.Example.com/en/1", "http://blog.example.com/en/", "http://x.com/fr", "http://x.net/es/1?q", "http://x.com", None, "no scheme",
            "http://pills.org/a", "http://good.org/a", "http://fakecom/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://pills.org/{i}", True) for i in range(20)] + [(f"http://good.org/{i}", False) for i in range(20)] + [(None, None)],
                                     "url string, bad boolean")
    out = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labelled).collect()}
    assert out == {0: ("www.example.com", "www.example.com/en/", "allow"), 1: ("blog.example.com", "example.com/en/", "block"), 2: ("x.com", "com/", "allow"),
                   3: ("x.net", "net/es/", "block"), 4: ("x.com", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
                   7: ("pills.org", None, "block"), 8: ("good.org", None, "allow"), 9: ("fakecom", None, "allow")}


def test_url_rules_equal_a_search_of_all_token_combinations(spark):
    rng = random.Random(4)
    # Made-up addresses; "offer" and "today" always occur together.
    pool = [["offer", "today"], ["cheap"], ["news"], ["pills"], ["shop"], ["blog"]]
    paths = [sum(rng.sample(pool, rng.randint(1, 4)), []) for _ in range(120)]
    bad = [("cheap" in p and "offer" in p) or rng.random() < 0.2 for p in paths]
    labelled = [("http://a.org/" + "/".join(p), b) for p, b in zip(paths, bad)]
    rules = {}
    for size in range(1, 9):
        for rule in itertools.combinations(["a", "offer", "today", "cheap", "news", "pills", "shop", "blog"], size):
            fits = [b for p, b in zip(paths, bad) if set(rule) <= {"a", *p}]
            if sum(fits) >= 6 and sum(fits) >= 0.6 * len(fits):
                rules[rule] = sum(fits) / len(fits)
    urls = [["offer", "cheap"], ["today", "cheap"], ["today"], ["offer", "news"], ["pills", "shop", "cheap"], ["other"], *paths[:40]]
    pages = spark.createDataFrame([(i, "http://b.org/" + "/".join(p)) for i, p in enumerate(urls)], "page_id long, url string")
    found = url_rules.matching_rules(pages, url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"), min_support=0.05))
    want = {i: max(c for rule, c in rules.items() if set(rule) <= set(p)) for i, p in enumerate(urls) if any(set(rule) <= set(p) for rule in rules)}
    assert {r.page_id: round(r.confidence, 9) for r in found.collect()} == {i: round(c, 9) for i, c in want.items()}
    assert {0, 1} <= set(want) and 5 not in want


def test_url_rules_stay_few_where_addresses_share_a_long_path(spark):
    shared = "/".join(f"part{i}" for i in range(20))
    rules = url_rules.mine_rules(spark.createDataFrame([(f"http://a.org/{shared}/{i}", True) for i in range(200)], "url string, bad boolean"))
    assert [len(part) for r in rules.collect() for part in r.tokens] == [22]


def test_empty_tables(empty):
    docs, items = empty(SCHEMA), empty("item_id long, text string")
    ranks = {bytes([i]): i for i in range(256)}
    for out in (near_duplicates.near_duplicate_groups(docs), line_quality.clean_documents(docs), shards.shuffle_into_shards(docs),
                decontamination.find_benchmark_words(docs, items), repeated_passages.remove_repeated_passages(docs), byte_bpe.encode(docs, ranks),
                token_counts.count_tokens(docs, [("a", -1.0)]), license_scan.scan_licenses(docs),
                main_text.extract_main_text(empty("page_id long, url string, html string")),
                url_rules.judge_urls(empty("page_id long, url string"), empty("url string, bad boolean"))):
        assert out.count() == 0


def test_digests_of_documents(spark, texts):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    for r in shards.equal_row_shards(spark, path).collect():
        assert (r.size, r.text_crc32) == (len(text[r.doc_id].encode()) + 1, zlib.crc32(text[r.doc_id].encode()))
    for r in byte_bpe.byte_bpe_round_trip(spark, path).collect():
        assert r.decoded_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()
