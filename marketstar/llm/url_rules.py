"""Allow and block rules for URLs, matched by joining on hashed URL expressions.

A URL stands for every combination of a suffix of its host and a folder on its path. A
rule is found under its own host and folder. Both sides join on the first characters of
the expression's digest, which keeps the join key short; the whole digest and the rest of
the rule's path are compared after it. Only DataFrame functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.tables import stored

HOST_RULES = "values ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') as rules(host, path, verdict)"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keyed(df: DataFrame, expression: Column) -> DataFrame:
    return df.withColumn("digest", F.sha2(expression, 256)).withColumn("key", F.substring("digest", 1, 8))


def judge_locations(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides each distinct (``host``, ``path``); locations that none fits are left out.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the path starts with the rule's. The rule with the longest text wins,
    then the one with the longer host, then ``block``. Rows that repeat a rule change nothing;
    one with a null in any column is left out.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    folder = F.regexp_extract("path", r"^(?s)(.*/)?", 0)
    rules = stored(_keyed(rules, F.concat("host", folder)), "url-rules")
    # No rule has more host labels or folders than this, so longer expressions match none.
    most_labels, most_folders = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")))).first()
    labels, folders = F.size(F.split("host", r"\.")), F.size(F.split("path", "/")) - 1
    part = lambda text, by, n: F.call_function("substring_index", F.col(text), F.lit(by), n)
    parts = locations.select("host", "path").distinct().select(
        "host",
        "path",
        F.transform(F.sequence(F.lit(1), F.least(labels, F.lit(most_labels or 1))), lambda n: part("host", ".", -n)).alias("hosts"),
        F.transform(
            F.sequence(F.lit(0), F.least(folders, F.lit(most_folders or 0))),
            lambda n: F.when(n == 0, "").otherwise(F.concat(part("path", "/", n), F.lit("/"))),
        ).alias("folders"),
    )
    expanded = parts.select("host", "path", "folders", F.explode("hosts").alias("suffix")).select(
        "host", "path", "suffix", F.explode("folders").alias("folder")
    )
    expanded = _keyed(expanded, F.concat("suffix", "folder"))
    met = expanded.alias("u").join(rules.alias("r"), "key")
    met = met.where((F.col("u.digest") == F.col("r.digest")) & F.startswith("u.path", "r.path"))
    text = F.concat("r.host", "r.path")
    order = F.struct(F.length(text).alias("a"), F.length("r.host").alias("b"), F.col("r.verdict").alias("verdict"), text.alias("rule"))
    return met.groupBy("u.host", "u.path").agg(F.max(order).alias("best")).select("host", "path", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row; without a rule, ``default``.

    A null url, or one without ``://``, has an empty host and path and no rule. Columns of
    ``pages`` with one of these four names are replaced.
    """
    added = ["host", "path", "rule", "verdict"]
    placed = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    # Written down first, so that Spark sees how the rows of a frequent url pile up, and splits them.
    judged = stored(judge_locations(placed, rules), "judged-locations")
    kept = [c for c in pages.columns if c not in added]
    return placed.join(judged, ["host", "path"], "left").select(*kept, *added[:3], F.coalesce("verdict", F.lit(default)).alias("verdict"))


def run_url_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, spark.sql(f"select * from {HOST_RULES}")).select("page_id", "host", "path", "rule", "verdict")
