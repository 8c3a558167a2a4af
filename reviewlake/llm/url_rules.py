"""Judge URLs by host and path rules with a sort-merge range join.

A rule applies to a host, all its subdomains and all paths that start with the rule's. Written with
the host's labels reversed, a rule is a prefix, and everything it covers forms one interval of the
sorted keys: ``net.example/en/`` covers the keys up to the first one that does not start so. Sorting
URLs and interval bounds together lets one sweep carry the stack of open rules along; the innermost
one is the longest that fits. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.tables import Workspace, in_order

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"  # of URLs that no rule fits
_AFTER = "\U0010ffff"  # sorts behind everything that can follow a prefix


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z as a-z."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def canonical_key(host: Column, path: Column) -> Column:
    """Host labels from the top level down, then the path: ``example.net``, ``/en/`` gives
    ``net.example./en/``. The dot behind every label keeps ``net.exam`` from covering it."""
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.concat_ws(".", labels), F.lit("."), path)


def _open_rules(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule changes: ``key`` and the ``rule`` (a struct) from there on.

    A rule opens at its key and closes behind its last possible key, where the next rule around
    it is the innermost again. That one is found by joining on the key's own prefixes.
    """
    prefix = F.explode(F.transform(F.sequence(F.lit(1), F.length("key") - 1), lambda n: F.substring("key", F.lit(1), n)))
    inner = rules.select("key", prefix.alias("prefix"))
    around = (
        inner.join(rules.select(F.col("key").alias("prefix"), "rule"), "prefix")
        .groupBy("key")
        .agg(F.max_by("rule", F.length("prefix")).alias("outer"))
    )
    opens = rules.select("key", "rule")
    closes = rules.join(around, "key", "left").select(F.concat("key", F.lit(_AFTER)).alias("key"), F.col("outer").alias("rule"))
    return opens.union(closes)


def innermost_rules(workspace: Workspace, points: DataFrame, rules: DataFrame) -> DataFrame:
    """For each row of ``points``, the longest rule whose key is a prefix of the row's ``key``.

    ``rules`` has unique keys. All rows are sorted over many tasks; each task starts with the rule
    left open by those before it. Adds ``rule``, which is null where none fits.
    """
    columns = [c for c in points.columns if c != "key"]
    events = _open_rules(rules).select("key", "rule", F.lit(0).alias("kind"), *(F.lit(None).cast(points.schema[c].dataType).alias(c) for c in columns))
    no_rule = F.lit(None).cast(rules.schema["rule"].dataType)
    rows = events.union(points.select("key", no_rule.alias("rule"), F.lit(1).alias("kind"), *columns))
    placed = in_order(workspace, rows, [F.col("key"), F.col("kind"), *(F.col(c) for c in columns)], "sweep")
    # A closing event can leave no rule open, so what is carried along is the event, not its rule.
    event = F.when(F.col("kind") == 0, F.struct("rule"))
    left_open = placed.groupBy("part").agg(F.max_by(event, F.when(F.col("kind") == 0, F.col("row"))).alias("_last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_open.select("part", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    sofar = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.withColumn("_event", F.last(event, ignorenulls=True).over(sofar))
        .where("kind = 1")
        .join(F.broadcast(carried), "part")
        .select("key", *columns, F.coalesce("_event", "_carried")["rule"].alias("rule"))
    )


def judge_urls(
    workspace: Workspace, urls: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. The longest rule that fits wins;
    of equally long ones, the last in alphabetical order. A rule given
    both ways blocks. Without a fitting rule, ``rule`` is null and
    the verdict is ``default``; so it is for null URLs and those without ``://``, whose host and
    path are empty.

    A URL is looked up under its host and each parent domain for which there are rules at all.
    Equal URLs are looked up once. Input columns named like an added one are replaced.
    """
    keyed = workspace.save(
        rules.groupBy(_lower(F.col("host")).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(
            "host",
            canonical_key(F.col("host"), F.col("path")).alias("key"),
            F.struct(F.concat("host", "path").alias("name"), "verdict").alias("rule"),
        ),
        "rules",
    )
    kept = F.struct(*(urls[c] for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")))
    split = urls.select(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), kept.alias("kept"))
    distinct = split.where("host != ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    looked_up = distinct.select("host", "path", F.explode(parents).alias("parent")).join(
        keyed.select(F.col("host").alias("parent")).distinct(), "parent"
    )
    points = looked_up.select(canonical_key(F.col("parent"), F.col("path")).alias("key"), "host", "path")
    fitting = innermost_rules(workspace, points, keyed.select("key", "rule")).where("rule IS NOT NULL")
    longest = workspace.save(
        fitting.groupBy("host", "path").agg(F.max_by("rule", F.struct(F.length("rule.name"), "rule.name")).alias("_rule")), "verdicts"
    )
    return split.join(longest, ["host", "path"], "left").select(
        "kept.*",
        "host",
        "path",
        F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl may keep, by ``RULES``.

    One row per page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(Workspace(spark, "url-rules"), pages, rules).drop("url")
