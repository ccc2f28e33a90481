"""Allow and block rules for URLs, by a sorted sweep over host intervals.

Host names are written with their labels in reverse (``com.example.www.``).  A host and all its
subdomains then form one interval of the sorted keys, and the intervals of rules are nested or
apart.  URLs and rules are sorted together; the sweep keeps the rules whose interval is open on
a stack and gives every URL the longest of them that fits its path.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import read_table

SAMPLED_PER_PARTITION = 50
NO_ID = -(2**63)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of the column ``url``; both are empty for a
    null URL and one without ``://``."""
    rest = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    return (
        pages.withColumn("rest", rest)
        .withColumn("host", F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1),
                                        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        .withColumn("path", F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1)).drop("rest")
    )


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a full stop."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk the rows of a partition by (stretch, key), rules before URLs of the same key."""
    stretch, open_rules = None, []  # of (key, host, {path: verdict}, path lengths, longest first)
    for batch in batches:
        out = []
        for part, key, page_id, no_id, host, path, verdict in zip(
                batch.stretch, batch.key, batch.page_id, batch.no_id, batch.host, batch.path, batch.verdict, strict=True):
            if part != stretch:
                stretch, open_rules = part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if verdict is not None:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, host, {}, []))
                paths, lengths = open_rules[-1][2:]
                paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict
                lengths[:] = sorted({len(p) for p in paths}, reverse=True)
                continue
            best, rule, found = -1, None, None
            for _, rule_host, paths, lengths in open_rules:
                fits = next((path[:n] for n in lengths if n <= len(path) and path[:n] in paths), None)
                if fits is not None and len(rule_host) + len(fits) > best:
                    best, rule, found = len(rule_host) + len(fits), rule_host + fits, paths[fits]
            out.append((page_id, no_id, host, path, rule, found))
        yield pd.DataFrame(out, columns=["page_id", "no_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has (host, path, verdict), verdict ``allow`` or ``block``.  A rule fits its host and
    all subdomains if the URL's path starts with its path; the rule with the longest host and path
    decides, of two that are equally long the one with the longer path, and of two equal rules the
    blocking one.  Without a rule the verdict is ``otherwise``.

    The sorted keys are cut into stretches of about equal size by a bounded sample, which affects
    only the balance.  A host with many URLs spans several stretches, and a rule is sent to every
    stretch that its interval reaches.
    """
    urls = with_url_parts(pages).select(
        F.coalesce("page_id", F.lit(NO_ID)).alias("page_id"), F.col("page_id").isNull().alias("no_id"), "host", "path",
        host_key(F.col("host")).alias("key"), F.lit(None).cast("string").alias("verdict"))
    place = F.struct("key", "page_id")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = parts * SAMPLED_PER_PARTITION
    sample = urls.select(place.alias("p")).sample(min(1.0, wanted / max(1, urls.count())), seed=5).select("p.*").collect()
    ordered = sorted((r.key, r.page_id) for r in sample)
    cuts = sorted({ordered[len(ordered) * i // parts] for i in range(1, parts)}) if ordered else []

    @F.pandas_udf("int")
    def stretch(key: pd.Series, page_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, x) for x in zip(key, page_id, strict=True)], dtype="int32")

    keyed = rules.select(F.lit(NO_ID).alias("page_id"), F.lit(True).alias("no_id"), "host", "path", host_key(F.col("host")).alias("key"), "verdict")
    # '/' follows '.', so this is the first key after the host and its subdomains.
    after = F.expr("concat(substring(key, 1, length(key) - 1), '/')")
    reach = F.sequence(stretch("key", F.lit(NO_ID)), stretch(after, F.lit(NO_ID)))
    both = urls.withColumn("stretch", stretch("key", "page_id")).unionByName(
        keyed.withColumn("stretch", F.explode(reach)))
    swept = (
        both.repartitionById(len(cuts) + 1, "stretch")
        .sortWithinPartitions("stretch", "key", F.col("verdict").isNull(), "page_id")
        .mapInPandas(_sweep, "page_id long, no_id boolean, host string, path string, rule string, verdict string")
    )
    return swept.select(F.when(~F.col("no_id"), F.col("page_id")).alias("page_id"), "host", "path", "rule",
                        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


# Rules of the crawl: (host, path, verdict).
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the crawl rules on the URL of every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)
