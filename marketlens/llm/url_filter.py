"""Allow and block rules for web addresses.

A rule is a host with a path, such as ``example.org`` and ``/es/``. It covers the host and
its subdomains, as far as the address's path starts with the rule's. Each address is
expanded into the host suffixes and path prefixes that some rule could have, and their
digests are looked up by a short prefix. A hit counts once the full digest agrees; of
several, the longest rule decides. Rule lists of any length work: short ones are
broadcast, longer ones joined by salted keys, since the expression of a common host
may stand for a third of all addresses.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
PREFIX_HEX = 8  # digest digits that the join compares
BROADCAST_RULES, SALTS = 100_000, 32

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 1), '') AS host,
        coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 2), '') AS path
    FROM pages
), lowered AS (
    SELECT page_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM parts
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), hits AS (
    SELECT page_id, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
        max_by(verdict, length(rule_host || rule_path)) AS verdict
    FROM lowered JOIN rules ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM lowered LEFT JOIN hits USING (page_id)
"""


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    before = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.substring_index(before, "/", 1)
    path = F.substr(before, F.length(host) + 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """``host, path, verdict`` rows from a list in code."""
    names = ("host", "path", "verdict")
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, rule)]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = ALLOW, broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. The longest rule that fits wins,
    then the one with the longer host; of equal rules with different verdicts,
    ``block`` wins. Without one, ``rule`` is null and ``default`` is the verdict. A rule
    with a null field is ignored. Repeated rows and null ids are kept, other columns ignored.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    # one row: what shapes rules have (labels of the host, length of the path)
    shapes = rules.agg(F.collect_set(F.struct(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars"))).alias("shapes"))
    expression = F.concat("host", "path")
    known = rules.groupBy(expression.alias("rule"), F.length("host").alias("rank")).agg(F.max("verdict").alias("verdict"))
    known = known.withColumn("full", F.sha2("rule", 256)).withColumn("short", F.substring("full", 1, PREFIX_HEX))

    host, path = address_parts(F.col("url"))
    # repeated rows are judged once
    own = pages.select("page_id", host.alias("host"), path.alias("path")).groupBy("page_id", "host", "path").agg(F.count(F.lit(1)).alias("copies"))
    keys = ["page_id", "host", "path", "copies"]
    # one row beside each address
    fitting = F.filter("shapes", lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["chars"] <= F.length("path")))

    def part(shape: Column) -> Column:
        suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"])
        return F.concat(suffix, F.substr("path", F.lit(1), shape["chars"]))

    expanded = own.crossJoin(F.broadcast(shapes)).select(*keys, F.explode_outer(F.transform(fitting, part)).alias("expression"))
    expanded = expanded.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, PREFIX_HEX)).drop("expression")
    on = ["short"]
    if known.limit(broadcast_rules + 1).count() <= broadcast_rules:
        known = F.broadcast(known)
    else:
        on.append("salt")
        expanded = expanded.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
        known = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    hit = F.when(F.col("digest") == F.col("full"), F.struct(F.length("rule").alias("chars"), "rank", "rule", "verdict"))
    judged = expanded.join(known, on, "left").groupBy(*keys).agg(F.max(hit).alias("hit"))
    verdicts = judged.select("page_id", "host", "path", F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict"), "copies")
    return verdicts.select("*", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "col")


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page by ``SITE_RULES``."""
    return judge_addresses(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark, SITE_RULES))
