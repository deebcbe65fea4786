"""Secrets in texts, found through a trigram inverted index.

Every rule is a regular expression.  The trigrams that any match must hold are
derived from it, as alternatives of sets.  An index maps these trigrams to the
documents that hold them; intersecting its lists gives each rule's candidates,
and only they are searched with the expression.  A rule without a mandatory trigram
searches every text.  Column functions do all the work on texts.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as patterns
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlake.llm.line_quality import bind

SEGMENT_DOCS = 4000  # documents of one index segment, the unit of intersection
MAX_ALTERNATIVES = 16  # beyond this, an expression asks for less
MAX_CLASS = 8  # larger character classes break a run of letters
SUM_BLOCK = 256


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` count if ``group`` has ``min_chars`` characters.

    Patterns use the syntax that Java and Python share.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
]
# Published formats of keys and tokens.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("github", r"(?<![A-Za-z0-9_])(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_password", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@"),
    Rule("bearer", r"(?i:authorization: bearer )[A-Za-z0-9+/_.=~-]{20,}"),
]
RULES = BASE_RULES + MORE_RULES


def _weakest(found: set) -> set:
    """Leave out alternatives that ask for more than another one."""
    weakest = {a for a in found if not any(b != a and b[0] <= a[0] and a[1].endswith(b[1]) for b in found)}
    # Forgetting the last letters only weakens the query.
    return weakest if len(weakest) <= MAX_ALTERNATIVES else _weakest({(grams, "") for grams, _ in weakest}) \
        if any(tail for _, tail in weakest) else {(frozenset(), "")}


def _follow(found: set, tree) -> set:
    """Alternatives (trigrams, last two letters) after the parts of ``tree``."""
    def broken(alternatives: set) -> set:
        return {(grams, "") for grams, _ in alternatives}

    def letter(alternatives: set, code: int) -> set:
        if code > 127:
            return broken(alternatives)
        out = set()
        for grams, tail in alternatives:
            run = tail + chr(code).lower()
            out.add((grams | {run} if len(run) == 3 else grams, run[-2:]))
        return out

    for kind, value in tree:
        if kind is op.LITERAL:
            found = letter(found, value)
        elif kind is op.IN and len(value) <= MAX_CLASS and all(k is op.LITERAL for k, _ in value):
            found = set().union(*(letter(found, code) for _, code in value))
        elif kind is op.BRANCH:
            found = set().union(*(_follow(found, branch) for branch in value[1]))
        elif kind is op.SUBPATTERN:
            found = _follow(found, value[-1])
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, part = value
            skipped = found if least == 0 else set()
            taken = _follow(found, part)
            found = skipped | (taken if most == 1 else broken(taken))
        elif kind not in (op.ASSERT, op.ASSERT_NOT, op.AT):
            found = broken(found)
        found = _weakest(found)
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Lower-case trigrams of every match, as alternatives of which one holds in full.

    Empty if some match need not hold any trigram: such a rule searches all texts.
    """
    found = _weakest({(grams, "") for grams, _ in _follow({(frozenset(), "")}, patterns.parse(pattern))})
    return [] if (frozenset(), "") in found else sorted(sorted(grams) for grams, _ in found)


def trigram_index(docs: DataFrame, trigrams: list[str], key: str = "key", segment_docs: int = SEGMENT_DOCS) -> DataFrame:
    """``segment, trigram, keys``: the keys of the texts that hold a trigram, in either case.

    Only ``trigrams`` are indexed, those that the rules ask for.  Segments hold about ``segment_docs`` documents each.
    """
    segments = docs.count() // segment_docs + 1
    held = bind(F.lower("text"), lambda low: F.filter(F.lit(trigrams), lambda t: low.contains(t)))
    return docs.select(key, F.explode(held).alias("trigram")) \
        .groupBy(F.pmod(F.xxhash64(key), F.lit(segments)).alias("segment"), "trigram").agg(F.collect_set(key).alias("keys"))


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """``key, kinds``: for every document the kinds whose trigram query it meets."""
    lists = index.groupBy("segment").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))

    postings = lambda t: F.coalesce(F.element_at("lists", t), F.array().cast("array<long>"))
    # All trigrams of an alternative must hold, of the alternatives any.
    meets = lambda grams: F.aggregate(F.slice(grams, 2, F.size(grams)), postings(grams[0]), lambda found, t: F.array_intersect(found, postings(t)))
    wanted = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(query).alias("query")) for kind, query in queries.items()])
    hits = F.transform(wanted, lambda w: F.struct(
        w["kind"].alias("kind"), F.array_distinct(F.flatten(F.transform(w["query"], meets))).alias("keys")))
    return lists.select(F.inline(hits)).select("kind", F.explode("keys").alias("key")) \
        .groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def running_sums(values: Column) -> Column:
    """Sum of each value and all before it; blocks keep the work small in long arrays."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / SUM_BLOCK).cast("int")),
                         lambda b: total(F.slice(values, b * SUM_BLOCK + 1, F.lit(SUM_BLOCK))))
    before = bind(blocks, lambda b: F.aggregate(b, F.array(F.lit(0).cast("long")), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x))))
    return F.when(F.size(values) > 0, bind(before, lambda b: F.transform(
        values, lambda _, i: F.get(b, F.floor(i / SUM_BLOCK).cast("int")) + total(F.slice(values, i - i % SUM_BLOCK + 1, i % SUM_BLOCK + 1))))) \
        .otherwise(F.array().cast("array<long>"))


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of one rule as structs of start, rank and end, in code points; matches that are too short are left out."""
    pattern = F.lit(rule.pattern)
    lengths = lambda found: F.transform(found, F.length)
    gaps = lengths(F.split(text, rule.pattern))  # what lies before each match, and after the last
    found = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    judged = lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))) if rule.group else found
    ends = bind(F.struct(gaps.alias("gaps"), found.alias("found")), lambda m: F.arrays_zip(
        running_sums(F.zip_with(m["found"], F.slice(m["gaps"], 1, F.size(m["found"])), lambda a, b: a + b)).alias("end"), m["found"].alias("n")))
    spans = F.zip_with(ends, judged, lambda e, n: F.struct(
        (e["end"] - e["n"]).alias("start"), F.lit(rank).alias("rank"), e["end"].alias("end"), n.alias("judged")))
    return F.transform(F.filter(spans, lambda s: s["judged"] >= rule.min_chars), lambda s: s.dropFields("judged"))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """All rows and columns of ``docs`` with ``secrets``: array of (kind, start, end) by start, then rule.

    Places count code points, the end is exclusive.  Matches of one rule do not overlap, those of
    different rules may.  A null or empty text has an empty array.  Rows may lack an id or share one:
    ``doc_id`` only leads from the index to the texts.  An input column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    text = F.coalesce("text", F.lit(""))
    packed = docs.select(F.struct("*").alias("row"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"))
    if indexed:
        index = trigram_index(packed, sorted({t for query in indexed.values() for grams in query for t in grams}))
        # One join strategy at every size: the candidates grow with the corpus.
        packed = packed.join(candidates(index, indexed).hint("merge"), "key", "left")
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint>>")
    found = []
    for rank, rule in enumerate(rules):
        due = F.array_contains("kinds", rule.kind) if rule.kind in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(due, rule_spans(F.col("text"), rule, rank)).otherwise(none))
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(F.sort_array(F.flatten(F.array(*found))), lambda s: F.struct(
        F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return packed.select("row.*", secrets.alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, digest of their places, and all places."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = [rule.kind for rule in BASE_RULES]
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))
