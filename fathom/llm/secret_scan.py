"""Finding credentials in texts with regular expressions and a trigram index.

Each rule's pattern yields a Boolean query over three-letter strings that every match must contain.
An inverted index lists the documents that hold each such trigram; intersecting its postings leaves
the few documents on which the pattern has to run. A rule without a mandatory trigram runs on all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.tables import table_path

#: Sets of alternative strings are followed up to this size; a larger one ends the literal run.
ALTERNATIVES = 8


@dataclass(frozen=True)
class Rule:
    """A match of ``pattern`` counts if its group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
)


def _literals(node) -> set[str] | None:
    """All strings that one parsed item can match, in lower case, or None if they are too many."""
    op, arg = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
        found = {chr(c).lower() for _, c in arg}
    elif op == "SUBPATTERN":
        found = _sequence(arg[3])
    elif op == "BRANCH":
        parts = [_sequence(part) for part in arg[1]]
        found = None if None in parts else set().union(*parts)
    elif op == "MAX_REPEAT" and arg[1] == 1:
        found = _sequence(arg[2])
        found = found and found | {""}
    else:
        return None
    return found if found and len(found) <= ALTERNATIVES else None


def _sequence(nodes) -> set[str] | None:
    parts = [_literals(node) for node in nodes]
    if None in parts:
        return None
    found = {"".join(words) for words in product(*parts)}
    return found if len(found) <= ALTERNATIVES else None


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams: each match of ``pattern`` contains all of one set.

    Empty if no trigram is mandatory. The longest run of literals in the pattern is used.
    """
    runs: list[set[str]] = [{""}]
    for node in _parser.parse(pattern):
        words = _literals(node)
        joined = words and {a + b for a, b in product(runs[-1], words)}
        if joined and len(joined) <= ALTERNATIVES:
            runs[-1] = joined
        else:
            runs.append(words or {""})
            if words is None:
                runs.append({""})
    best = max(runs, key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return []
    return [frozenset(word[i : i + 3] for i in range(len(word) - 2)) for word in sorted(best)]


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, doc_id) for each of ``trigrams`` that a text contains in any case."""

    def held(lower: Column) -> Column:
        return F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]))

    # A one-element array holds the lower-case text, so that it is made once and not for each trigram.
    found = F.flatten(F.transform(F.array(F.lower("text")), held))
    return documents.select(F.explode(found).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect the postings: doc_id and the kinds whose trigram query the document meets."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for part in query for t in part})
    if not trigrams:
        return documents.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    held = trigram_postings(documents, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def meets(query: list[frozenset[str]]) -> Column:
        parts = [F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(part))))) == len(part) for part in query]
        return reduce(Column.__or__, parts)

    kinds = F.array_compact(F.array(*[F.when(meets(query), F.lit(kind)) for kind, query in queries.items() if query]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


SPAN = "struct<start:int,rank:int,stop:int,kind:string>"


def spans_of(rule: Rule, rank: int) -> Column:
    """The rule's matches in ``text``: leftmost, non-overlapping, then those with too short a group dropped.

    The text between matches and the matches themselves give each position by their lengths.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split("text", rule.pattern, -1)
    whole, part = F.regexp_extract_all("text", pattern, F.lit(0)), F.regexp_extract_all("text", pattern, F.lit(rule.group))
    sizes = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"), F.transform(whole, F.length).alias("size"), F.transform(part, F.length).alias("checked")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.coalesce(item["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("stop"), F.lit(rule.kind).alias("kind"))
        kept = F.when(item["checked"] >= rule.least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    return F.aggregate(sizes, start, step, lambda state: state["spans"])


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with secrets: spans (start, rank, stop, kind) by start, then in the order of ``rules``.

    Positions count code points; stop is exclusive. Other columns pass through. NULL and empty texts
    have no spans. Texts of any length are scanned whole; those without a doc_id are not in the index, so every
    pattern runs on them. Rows may share a doc_id.
    """
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    found = candidates(documents, rules).select(F.col("doc_id").alias("__doc_id"), F.col("kinds").alias("__kinds"))
    # The candidates are the small side: hashing them spares a sort of the texts.
    joined = documents.join(found.hint("shuffle_hash"), F.col("doc_id") == F.col("__doc_id"), "left")
    none = F.array().cast(f"array<{SPAN}>")
    spans = []
    for rank, rule in enumerate(rules):
        listed = F.col("doc_id").isNull() | F.array_contains("__kinds", rule.kind)
        run = listed if rule.kind in indexed else F.col("text").rlike(_quick(rule))
        spans.append(F.when(run, spans_of(rule, rank)).otherwise(none))
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("__doc_id", "__kinds")


def _quick(rule: Rule) -> str:
    """A whole match of a single repeated set has ``least`` characters in a row: tell that before locating it."""
    if rule.group == 0 and rule.pattern.startswith("[") and rule.pattern.endswith("]+") and rule.pattern.count("]") == 1:
        return f"{rule.pattern[:-1]}{{{max(rule.least, 1)}}}"
    return rule.pattern


def redact(scanned: DataFrame) -> DataFrame:
    """Replace each secret in ``text`` by its kind in angle brackets; overlapping secrets become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["text"], before, F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(span["start"] >= state["at"], marked).otherwise(state["text"]).alias("text"),
        )

    clean = F.aggregate("secrets", start, step, lambda s: F.concat(s["text"], F.substring("text", s["at"] + 1, F.length("text"))))
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents: counts of the three base kinds, a digest of their spans, and all spans."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return scan_secrets(documents).select(
        "doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
