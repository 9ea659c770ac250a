"""Block and allow rules for URLs, applied by a sort-merge range join.

A host is written from its last label to the first (``net.example.blog.``), so a rule for a
host and its subdomains covers one interval of the sorted keys, and the intervals of all rules
are nested or apart. URLs and rules are dealt out by key ranges, a rule to every range its
interval meets, and sorted. One sweep over each range keeps the rules around the current
key on a stack.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import load_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = "\U0010FFFF"
RANGE_SAMPLE = 20_000

# Rules for the crawl: host, path prefix, verdict.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case: from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL: what follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels of a host from last to first, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _with_range(df: DataFrame, column: str, name: str, cuts: list[str]) -> DataFrame:
    """Add the number of range limits at or below ``column``."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(cuts, k)).astype("int32")
    return df.withColumn(name, place(column))


def _fitting_rule(stack: list[tuple[str, dict]], path: str) -> tuple | None:
    """Longest rule on the stack whose path starts the URL's path; of equally long ones, that of the longer host."""
    best = None
    for _, rules in stack:
        for size in {len(p) for p in rules}:
            rule = rules.get(path[:size])
            if rule and (best is None or len(rule[0]) >= len(best[0])):
                best = rule
    return best


def _sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Go through rules and URLs in key order, with the rules around the current key on a stack."""
    stack: list[tuple[str, dict]] = []
    current = None
    for rows in batches:
        found = []
        for part, spot, path, rule, action in zip(rows["range"], rows["spot"], rows["path"], rows["rule"], rows["action"]):
            if part != current:
                current, stack = part, []
            while stack and not spot.startswith(stack[-1][0]):
                stack.pop()
            if not action:
                found.append(_fitting_rule(stack, path) or (None, default))
                continue
            if not stack or stack[-1][0] != spot:
                stack.append((spot, {}))
            # of two verdicts for one rule, block holds
            if stack[-1][1].get(path, ("", ""))[1] != "block":
                stack[-1][1][path] = (rule, action)
            found.append(None)
        if not any(found):
            continue
        rows = rows[["page_id", "host", "path"]].assign(found=found)[[f is not None for f in found]]
        yield rows.drop(columns="found").assign(rule=[f[0] for f in rows["found"]], verdict=[f[1] for f in rows["found"]])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (page_id, url).

    A rule (host, path, action) fits its host and all subdomains where the URL's path starts with
    its own; the longest fitting one decides. Without one, ``rule`` is null and ``verdict`` is
    ``default``. A URL that is null or has no ``://`` has an empty host and path. Rules with a null
    host, path or action are left out; repeated pages and rules do no harm.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # a row number's hash spreads a host or URL with very many pages over several ranges
    urls = urls.withColumn("spot", F.concat(host_key(F.col("host")), F.lit(" "), "path", F.lit(" "),
                                            F.hex(F.xxhash64(F.monotonically_increasing_id()))))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the range limits come from a sample of about RANGE_SAMPLE keys
    sampled = urls.where(F.pmod(F.xxhash64("spot"), F.lit(max(1, urls.count() // RANGE_SAMPLE))) == 0)
    spots = sorted(r["spot"] for r in sampled.select("spot").collect())
    cuts = spots[len(spots) // n::max(1, len(spots) // n)] if len(spots) > n else []

    given = rules.select("host", "path", "action").dropna().distinct()
    given = given.withColumns({"host": F.translate("host", _UPPER, _UPPER.lower())})
    given = given.select(F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path",
                         host_key(F.col("host")).alias("spot"), F.concat("host", "path").alias("rule"), "action")
    given = _with_range(_with_range(given, "spot", "lo", cuts).withColumn("end", F.concat("spot", F.lit(_LAST))), "end", "hi", cuts)
    given = given.select("page_id", "host", "path", "spot", "rule", "action", F.explode(F.sequence("lo", "hi")).alias("range"))
    urls = _with_range(urls.withColumns({"rule": F.lit(""), "action": F.lit("")}), "spot", "range", cuts)
    ordered = (urls.unionByName(given).repartition(n, "range")
               .sortWithinPartitions("range", "spot", F.col("action") == ""))
    kind = pages.schema["page_id"].dataType.simpleString()
    return ordered.mapInPandas(lambda batches: _sweep(batches, default),
                               f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, action string")
    return judge_urls(load_table(spark, data_dir, "pages").select("page_id", "url"), rules)
