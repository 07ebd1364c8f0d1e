"""Secrets in texts: a trigram index picks the candidates of each rule, the rule's
pattern confirms them. Only column expressions and joins are used."""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.operators.joins import join_bounded


class Rule(NamedTuple):
    """A match counts if ``group`` of it has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]+", 0, 24),
)
RULES = BASE_RULES + (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("forge", "gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
)
# Strings that a part of a pattern may stand for before it counts as open.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold to match: one set of trigrams out of each list.

    Trigrams are in lower case. An empty result means that no trigram is mandatory.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str] | None) -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings or {""}}
        if frozenset() not in sets:
            clauses.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))

    def strings_of(part) -> set[str] | None:
        """All strings (lower case) that one part of a pattern matches; None if too many."""
        kind, value = part
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN:
            named = [v for k, v in value if k is op.LITERAL]
            return {chr(v).lower() for v in named} if len(named) == len(value) else None
        if kind is op.SUBPATTERN:
            return joined(value[3])
        if kind is op.BRANCH:
            each = [joined(x) for x in value[1]]
            return None if None in each else set().union(*each)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
            once = joined(value[2])
            return once if once is None or value[0] else once | {""}
        return None

    def joined(parts) -> set[str] | None:
        made = {""}
        for part in parts:
            strings = strings_of(part)
            if strings is None or len(made) * len(strings) > MOST_STRINGS:
                return None
            made = {a + b for a in made for b in strings}
        return made

    run: set[str] = {""}
    for part in parser.parse(pattern):
        strings = strings_of(part)
        if strings is None or len(run) * len(strings) > MOST_STRINGS:
            close(run)
            run = {""} if strings is None else strings
        else:
            run = {a + b for a in run for b in strings}
    close(run)
    return clauses


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index ``(trigram, key)`` of texts ``(key, text)``, for the given trigrams."""
    lowered = texts.select("key", F.lower("text").alias("lowered"))
    held = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]
    return lowered.select("key", F.explode(F.array_compact(F.array(*held))).alias("trigram"))


def candidates(texts: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``(key, kinds)``: the rules whose trigram query a text meets, by posting lists."""
    rows = [
        (kind, c, a, len(s), t)
        for kind, clauses in queries.items() for c, sets in enumerate(clauses) for a, s in enumerate(sets) for t in sorted(s)
    ]
    wanted = texts.sparkSession.createDataFrame(rows, "kind string, clause int, option int, size int, trigram string")
    clauses = F.create_map(*(F.lit(x) for kind, c in queries.items() for x in (kind, len(c))))
    index = postings(texts, sorted({r[4] for r in rows}))
    return (
        index.join(F.broadcast(wanted), "trigram")
        .groupBy("key", "kind", "clause", "option", "size").agg(F.countDistinct("trigram").alias("n")).where("n = size")
        .groupBy("key", "kind").agg(F.countDistinct("clause").alias("n")).where(F.col("n") == clauses[F.col("kind")])
        .groupBy("key").agg(F.collect_list("kind").alias("kinds"))
    )


def least_pattern(rule: Rule) -> str:
    """A pattern found in every text with a match that counts: the rule's own, with a
    repeated last character asked for as often as the shortest such match holds it."""
    *before, (kind, value) = parsed = parser.parse(rule.pattern)
    if rule.group or kind is not op.MAX_REPEAT or not rule.pattern.endswith("+") or value[2].getwidth() != (1, 1):
        return rule.pattern
    return f"{rule.pattern[:-1]}{{{max(1, rule.least - parsed[: len(before)].getwidth()[1])},}}"


def spans_of(text: Column, rule: Rule) -> Column:
    """The rule's matches as ``(start, end, kind)`` in code points, leftmost first.

    The text between matches gives their places.
    """
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    part = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    span = lambda at, m: F.struct((at + m["0"]).alias("start"), (at + m["0"] + m["1"]).alias("end"), F.lit(rule.kind).alias("kind"))
    step = lambda acc, m: F.struct(
        (acc["at"] + m["0"] + m["1"]).alias("at"),
        F.when(m["2"] >= rule.least, F.concat(acc["spans"], F.array(span(acc["at"], m)))).otherwise(acc["spans"]).alias("spans"),
    )
    matches = F.filter(F.arrays_zip(between.alias("0"), whole.alias("1"), part.alias("2")), lambda m: m["1"].isNotNull())
    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda acc: acc["spans"])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, spans)``, one row per row of ``docs``: all matches of the rules as
    ``(start, end, kind)``, by start and then in the order of the rules.

    A rule without mandatory trigrams scans every text; the others only those that their
    trigram query leaves. A null text has no spans. Repeated ids and rows are scanned each.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    none = F.array().cast("array<string>")
    picked = join_bounded(rows, candidates(rows, queries), "key", "left") if queries else rows.withColumn("kinds", none)
    picked = picked.withColumn("kinds", F.coalesce("kinds", none))
    nothing = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    found = []
    for rule in rules:
        # text that holds no match at all is told by one search
        sought = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.lit(True)
        found.append(F.when(sought & F.col("text").rlike(least_pattern(rule)), spans_of(F.col("text"), rule)).otherwise(nothing))
    order = F.create_map(*(F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)))
    by_start = F.transform(F.concat(*found), lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(by_start), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return picked.select("doc_id", "text", spans.alias("spans"))
