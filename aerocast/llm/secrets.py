"""Credentials in whole texts, found through a trigram index.

Each rule is a regular expression. From it follows a Boolean query over trigrams that any
match must contain (``trigram_query``). An inverted index lists, for each trigram that some
rule asks for and each block of neighbouring keys, the texts that hold it. Intersecting and
joining these postings leaves the texts worth reading, and the expressions run on those
alone. A rule without any mandatory trigram, such as a run of hex digits, reads every text.

Everything is DataFrame work inside the JVM. The candidates are stored first, so that the
join with the texts is planned by their true size.

Defined results: null and empty texts have no spans; repeated keys are looked at row by
row; rows without a key are not in the index and are read whole; offsets count code
points, with the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.storage import stored
from aerocast.llm.trigram_query import ANY, trigram_query, trigrams

BLOCK_BITS = 13  # texts with equal keys beyond these bits share a postings list
PLACEHOLDER = "[secret]"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"(?:ghp|gho|ghu|ghs|ghr|github_pat)_[A-Za-z0-9_]{36,}"),
    Rule("chat_bot", r"(?:xoxb|xoxa|xoxp|xoxr|xoxs)-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_postings(docs: DataFrame, wanted: set[str], key: str, text: str) -> DataFrame:
    """Keys of the texts that hold each wanted trigram, by block of keys."""
    folded = F.lower(text)
    held = F.array_compact(F.array(*[F.when(folded.contains(t), F.lit(t)) for t in sorted(wanted)]))
    return docs.select(F.col(key).alias("key"), F.explode(held).alias("trigram")).groupBy(
        F.shiftright("key", BLOCK_BITS).alias("block"), "trigram").agg(F.collect_set("key").alias("keys"))


def answer(query: tuple | str, postings: Column) -> Column:
    """Keys that satisfy a trigram query, given a map of one block's postings."""
    if isinstance(query, str):
        return F.coalesce(postings[query], F.array().cast("array<bigint>"))
    first, *rest = [answer(q, postings) for q in query[1]]
    for other in rest:
        first = F.array_intersect(first, other) if query[0] == "and" else F.array_union(first, other)
    return first


def candidates(docs: DataFrame, rules: tuple[Rule, ...], key: str, text: str) -> DataFrame:
    """For each key that the index can't rule out, the kinds to look for."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q != ANY}
    wanted = set().union(*map(trigrams, indexed.values()))
    blocks = trigram_postings(docs, wanted, key, text).groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("postings"))
    found = [F.struct(F.lit(kind).alias("kind"), answer(q, F.col("postings")).alias("keys")) for kind, q in indexed.items()]
    return blocks.select(F.explode(F.array(*found)).alias("f")).select("f.kind", F.explode("f.keys").alias("key")).groupBy(
        "key").agg(F.collect_set("kind").alias("kinds"))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans (start, order, end, kind) of one rule, leftmost first, without overlaps.

    The parts between matches and the matches themselves alternate; their lengths add up
    to the offsets.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    sizes = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole)), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"), F.transform(judged, F.length).alias("judged"))
    span = "struct<start:int,order:int,end:int,kind:string>"

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + x["size"]
        new = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(x["judged"] >= rule.least, F.concat(acc["spans"], F.array(new.cast(span)))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    found = F.aggregate(sizes, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def with_secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text",
                      into: str = "secret_spans") -> DataFrame:
    """The rows with all spans of all rules, by start and then by the order of the rules."""
    found = stored(candidates(docs, rules, key, text), "secret-candidates").select(
        F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
    joined = docs.join(found, F.col(key) == F.col("_key"), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = [
        rule_spans(whole, r, i) if trigram_query(r.pattern) == ANY
        else F.when(F.array_contains("_kinds", r.kind) | F.col(key).isNull(), rule_spans(whole, r, i)).otherwise(none)
        for i, r in enumerate(rules)
    ]
    return joined.withColumn(into, F.array_sort(F.flatten(F.array(*spans)))).drop("_key", "_kinds")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by one placeholder."""

    def step(acc: Column, s: Column) -> Column:
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        fresh = (s["start"] >= acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], between, F.lit(PLACEHOLDER))).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
