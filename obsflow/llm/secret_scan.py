"""Secret scans over every version of a corpus, remembered in a ledger of scanned contents.

A text is known by the SHA-256 of its bytes.  The ledger holds one row for each content and
rule version that has been scanned, with the spans found.  A run scans only contents that the
ledger lacks for some rule version, adds them to it, and joins the spans to every document that
holds the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table
from obsflow.session import new_work_dir, path_exists


class SecretRule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``least`` characters or
    more.  A changed rule needs a new ``version``, so that old contents are scanned again."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Secrets of any vendor: named assignments, access keys and long hexadecimal keys.
BASE_RULES = (
    SecretRule("assign", 1, r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    SecretRule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    SecretRule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
)
# Secrets with a form of their own: key files, signed web tokens, and public prefixes of vendors' tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s:,-]{0,20000}?-----END [A-Z ]{0,20}PRIVATE KEY-----", 0, 64),
    SecretRule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+", 0, 40),
    SecretRule("vendor", 1, r"(?:gh[oprsu]_[A-Za-z0-9]{36,}+|glpat-[A-Za-z0-9_-]{20,}+|xox[abeprs]-[A-Za-z0-9-]{20,}+|"
                            r"AIza[A-Za-z0-9_-]{35}|[rs]k_live_[A-Za-z0-9]{24,}+|SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43})", 0, 24),
)
# Appending copies an array, so spans are gathered in short arrays and these in a longer one.
SPANS_AT_ONCE = 256
LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start:int,end:int>>"


def find_spans(text: Column, rule: SecretRule) -> Column:
    """Spans of a rule's matches, left to right, as (start, end) in code points, end exclusive."""
    lengths = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), F.length)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, match: Column) -> Column:
        # The text after the last match has no match of its own and adds nothing.
        start = state["at"] + match["0"]
        end = start + F.coalesce(match["1"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        full = F.size(state["spans"]) >= SPANS_AT_ONCE
        spans = F.when(full, nothing).otherwise(state["spans"])
        return F.struct(end.alias("at"), F.when(match["2"] >= rule.least, F.concat(spans, span)).otherwise(spans).alias("spans"),
                        F.when(full, F.concat(state["before"], F.array(state["spans"]))).otherwise(state["before"]).alias("before"))

    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("before"))
    # As the argument of the walk the lengths are taken once, not again for every match.
    walked = F.aggregate(F.arrays_zip(between, lengths(0), lengths(rule.group)), begin, step,
                         lambda s: F.concat(F.flatten(s["before"]), s["spans"]))
    return F.when(text.rlike(rule.pattern), walked).otherwise(nothing)


def scan_unseen(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan the contents of ``docs`` that the ledger lacks and append what was found.

    A null text counts as empty.  Copies of a content are scanned once.
    """
    spark = docs.sparkSession
    wanted = F.array(*[F.lit(r.key) for r in rules])
    blobs = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "missing", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("missing", wanted)
    unseen = blobs.where(F.size("missing") > 0).groupBy("blob").agg(
        F.first("text").alias("text"), F.first("missing").alias("missing"))
    pairs = F.array(*[F.struct(F.lit(r.key).alias("rule"), F.when(
        F.array_contains("missing", r.key), find_spans(F.col("text"), r)).alias("spans")) for r in rules])
    scanned = unseen.select("blob", F.inline(pairs)).where(F.col("spans").isNotNull())
    scanned.write.mode("append").parquet(ledger)


def secrets_of_documents(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets) for every row of ``docs``: all spans found in its text, as structs
    (start, kind_no, end, kind) by start and then by the order of ``rules``.  The array is empty
    where there are none, null and empty texts included."""
    scan_unseen(docs, ledger, rules)
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    names = F.array(*[F.lit(r.kind) for r in rules])
    spans = (
        docs.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger)
        .where(F.col("rule").isin([r.key for r in rules])).where(F.size("spans") > 0)
        .select("blob", kinds[F.col("rule")].alias("kind_no"), F.explode("spans").alias("span"))
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
            "span.start", "kind_no", "span.end", F.get(names, F.col("kind_no")).alias("kind")))).alias("secrets"))
    )
    contents = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"))
    empty = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>")
    return contents.join(spans, "blob", "left").select("doc_id", F.coalesce("secrets", empty).alias("secrets"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, the digest of their spans, and the spans
    of all kinds as text."""
    found = secrets_of_documents(read_table(spark, root, "documents"), new_work_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    shown = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind_no"] < len(BASE_RULES))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(shown(base), 256).alias("base_sha256"), shown("secrets").alias("spans"))
