"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule is text like ``example.org/shop/``: a host, which stands for itself and
all its subdomains, and a path that the URL's path must start with.  Everything
here is plain DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX = 8

CRAWL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every page.

    ``rules`` has the columns rule and verdict.  Among the rules that fit, the
    longest wins, then the one with the longer host, then ``block``.  Pages that
    no rule fits get a NULL rule and the ``default`` verdict; so do NULL URLs
    and those without ``://``, whose host and path are empty.  Rules with a NULL
    in either column are ignored.  Columns of ``pages`` named like an added one
    are replaced.

    Each distinct URL is expanded into one expression for every shape that
    rules have: the number of host labels and the length of the path.  These
    meet the rules on the first hex digits of their SHA-256, and the full
    digest confirms them.  The shapes are the only thing collected; their
    number depends on the length of the longest rule, not on how many there are.
    """
    rules = rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).select(
        "rule", F.col("verdict").alias("_verdict"),
        F.substring_index("rule", "/", 1).alias("_rule_host"),
        F.sha2("rule", 256).alias("_rule_digest"),
    ).withColumns({
        "_labels": F.size(F.split("_rule_host", r"\.")),
        "_path_length": F.length("rule") - F.length("_rule_host"),
        "_prefix": F.substring("_rule_digest", 1, HASH_PREFIX),
    })
    shapes = rules.select("_labels", "_path_length").distinct().collect()

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    labels = F.split("host", r"\.")
    expressions = [
        F.when(
            (F.size(labels) >= shape["_labels"]) & (F.length("path") >= shape["_path_length"]),
            F.concat(F.substring_index("host", ".", -shape["_labels"]), F.substring("path", 1, shape["_path_length"])),
        )
        for shape in shapes
    ]
    expanded = (
        judged.select("host", "path").where(F.col("host") != "").distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*expressions) if shapes else F.array(F.lit("")))).alias("_text"))
        .withColumn("_digest", F.sha2("_text", 256))
        .withColumn("_prefix", F.substring("_digest", 1, HASH_PREFIX))
    )
    order = F.struct(F.length("rule"), F.length("_rule_host"), F.col("_verdict") == "block")
    found = (
        expanded.join(rules, "_prefix").where(F.col("_digest") == F.col("_rule_digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "_verdict"), order).alias("_best"))
    )
    # Stored, so that its size is known to the join and one frequent URL can be split over tasks.
    return (
        judged.drop("rule", "verdict").join(stored(found, "url-verdicts"), ["host", "path"], "left")
        .select(
            *[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
            "host", "path", F.col("_best.rule").alias("rule"),
            F.coalesce("_best._verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be kept, by the rules for their site and path."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


PAGE_URL_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
         coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages)
SELECT page_id, host, path,
  CASE WHEN concat('.', host) LIKE '%.example.org' AND starts_with(path, '/en/1') THEN 'example.org/en/1'
       WHEN concat('.', host) LIKE '%.example.org' AND starts_with(path, '/es/') THEN 'example.org/es/'
       WHEN concat('.', host) LIKE '%.org' AND starts_with(path, '/') THEN 'org/'
       WHEN concat('.', host) LIKE '%.com' AND starts_with(path, '/fr/') THEN 'com/fr/'
       WHEN concat('.', host) LIKE '%.com' AND starts_with(path, '/de/') THEN 'com/de/' END AS rule,
  CASE WHEN rule IN ('example.org/en/1', 'example.org/es/', 'com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM parts
"""
