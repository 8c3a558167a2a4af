"""Jobs that write and read stored tables: reports, gold, the topic and silver backfills.

Output folders are parameters; when omitted, a fresh folder below the session's shared
checkpoint folder (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators import clean
from reviewlake.operators import features as feat
from reviewlake.operators import load_history, reports
from reviewlake.plans import features as _features
from reviewlake.plans import ingest as _ingest
from reviewlake.plans import silver_reports as _reports
from reviewlake.schema import GOLD_FIELDS, RAW_FIELDS
from reviewlake.session import list_folders, move_folder, path_exists, remove_own_folder, require_rows, scratch_path
from reviewlake.sources import tsv
from reviewlake.sources.messages import header_value, publish, read_topic
from reviewlake.sources.reports import read_report, write_report
from reviewlake.sources.tables import (
    BACKFILLED,
    GOLD_ROWS_PER_FILE,
    LOADED_FILES,
    load_table,
    read_review_table,
    table_path,
    write_capped_parquet,
)

log = logging.getLogger(__name__)

SILVER = "review_silver"
TSV_LINES = "review_tsv_lines"
REVIEW_TOPIC = "product_reviews"

# The ten exploratory reports, in the order they are written.
EDA_REPORTS = {
    "summary": reports.summary,
    "numeric_stats": reports.numeric_stats,
    "missing_values": reports.missing_values,
    "rating_distribution": reports.rating_distribution,
    "verified_distribution": reports.verified_distribution,
    "vine_distribution": reports.vine_distribution,
    "monthly_reviews": reports.monthly_reviews,
    "top_products": reports.top_products,
    "top_customers": reports.top_customers,
    "avg_votes_by_rating": reports.avg_votes_by_rating,
}


# Files whose number of skipped lines is logged when lines are published.
LOGGED_FILES = 100

# Rows of each report that are printed.
DISPLAYED_ROWS = 20


def _display_order(name: str) -> list:
    """Sort order of each report for readers; no two rows of a report tie."""
    if name in ("summary", "numeric_stats"):
        label, names = ("metric", reports.HEADLINES) if name == "summary" else ("summary", reports.STAT_NAMES)
        return [F.array_position(F.array(*map(F.lit, names)), F.col(label))]
    first, second = reports.report_schema(name).names[:2]
    by_name = F.col(first).asc_nulls_first()
    return [by_name] if name in ("rating_distribution", "monthly_reviews", "avg_votes_by_rating") else [F.desc(second), by_name]


def show_reports(found: dict[str, DataFrame], parallel: int = 4) -> DataFrame:
    """Print the first rows of each report under its own heading, text uncut, and return what was printed.

    One row per printed row: ``report_name``, ``position`` in the report, ``row_key`` (its first column as
    text) and ``row_value`` (its second as a number).
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        tops = pool.map(lambda name: found[name].orderBy(*_display_order(name)).take(DISPLAYED_ROWS), found)
    printed = []
    for (name, report), rows in zip(found.items(), tops):
        print(f"\n=== {name} ===")
        report.sparkSession.createDataFrame(rows, report.schema).show(DISPLAYED_ROWS, truncate=False)
        for position, row in enumerate(rows, 1):
            key, value = (None if cell is None else kind(cell) for kind, cell in zip((str, float), row))
            printed.append((name, position, key, value))
    session = next(iter(found.values())).sparkSession
    return session.createDataFrame(printed, "report_name string, position int, row_key string, row_value double")


def write_eda_reports(
    silver: DataFrame, out_dir: str, show: bool = False, parallel: int = 4
) -> dict[str, str]:
    """Write the ten reports over ``silver``, each as one CSV file in ``out_dir/<report>``.

    Raises ``ValueError`` before writing anything when ``silver`` is empty. Every report folder is
    replaced; text is written untrimmed and NULL apart from ''. The reports are independent
    jobs, so up to ``parallel`` of them run at once. With ``show``, the first 20 rows of each
    report are also printed, untruncated.
    """
    require_rows(silver, "the silver table")

    def write_one(name: str) -> tuple[str, str]:
        path = f"{out_dir}/{name}"
        write_report(EDA_REPORTS[name](silver).orderBy(*_display_order(name)), path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = dict(pool.map(write_one, EDA_REPORTS))
    if show:
        show_reports({n: read_report(silver.sparkSession, p, reports.report_schema(n)) for n, p in paths.items()})
    return paths


def eda_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten exploratory reports and return the data rows found in each report file."""
    out_dir = out_dir or scratch_path(spark, "eda")
    paths = write_eda_reports(load_table(spark, tables_dir, SILVER), out_dir)
    counts = [
        read_report(spark, path, reports.report_schema(name)).select(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def report_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the ten exploratory reports for a reader and return the printed rows; an empty table is refused."""
    silver = require_rows(load_table(spark, tables_dir, SILVER), "the silver table")
    return show_reports({name: report(silver) for name, report in EDA_REPORTS.items()})


def headline_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Headline counts after each review file, from stored sketches; files that ``history`` knows are not read again."""
    history = history or scratch_path(spark, "headline-history")
    load_history.add_loads(load_table(spark, tables_dir, TSV_LINES), history)
    return load_history.headline_history(spark, history)


def report_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the verified-purchase distribution as a one-file CSV report and read it back."""
    folder = folder or scratch_path(spark, "report")
    silver = load_table(spark, tables_dir, SILVER)
    write_report(reports.verified_distribution(silver), folder)
    return read_report(spark, folder, reports.report_schema("verified_distribution"))


def build_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    rows_per_file: int = GOLD_ROWS_PER_FILE,
    partitions: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Load silver (Delta or Parquet), derive the features and overwrite the gold table.

    Raises ``ValueError`` on an empty silver table. Returns the gold table as read back. ``keep``
    names silver columns to store in front of the features; training needs ``review_id``.

    Review bodies are the bulk of silver, and the long-review flag needs the mean word count of
    the whole table before any row can be flagged. So the four row-wise features (and the rating)
    are computed in one pass over the bodies into a narrow staging table below the shared
    checkpoint folder; the mean and the flag are then taken from that table, and the staging
    table is removed once gold is written.
    """
    silver = require_rows(read_review_table(spark, silver_path), silver_path)
    staging = scratch_path(spark, "gold-staging")
    feat.row_features(silver, keep).write.parquet(staging)
    try:
        gold = feat.add_long_review_flag(spark.read.parquet(staging)).select(*keep, *GOLD_FIELDS)
        write_capped_parquet(gold, gold_path, rows_per_file, partitions)
    finally:
        remove_own_folder(spark, staging)
    return spark.read.parquet(gold_path)


def gold_build(spark: SparkSession, tables_dir: str, gold_path: str | None = None) -> DataFrame:
    """The gold feature table built from the stored silver table, as written and read back."""
    gold_path = gold_path or scratch_path(spark, "gold")
    return build_gold(spark, table_path(tables_dir, SILVER), gold_path)


def gold_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    gold_path: str | None = None,
    rows_per_file: int = GOLD_ROWS_PER_FILE,
) -> DataFrame:
    """Write the gold rows with a per-file row cap, replacing the folder's content; read back."""
    gold_path = gold_path or scratch_path(spark, "gold")
    gold = feat.gold_features(load_table(spark, tables_dir, SILVER))
    write_capped_parquet(gold, gold_path, rows_per_file)
    return spark.read.parquet(gold_path)


def table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver table, read as Delta when it has a transaction log, else as Parquet."""
    return read_review_table(spark, table_path(tables_dir, SILVER))


def chart_data(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The data behind the four report charts, read back from the report CSV folders.

    Rows ``(chart, position, category, value)``: mean body length and mean helpful votes per
    rating, reviews per rating (each in rating order) and the percentage share of each raw
    verified-purchase value, labelled 'verified' only for exactly 'Y'. A report folder without
    files contributes no rows.
    """
    parts = []
    avg = read_report(spark, f"{reports_dir}/avg_votes_by_rating", reports.report_schema("avg_votes_by_rating"))
    if avg is not None:
        for chart, column in (
            ("avg_review_length_by_rating", "avg_review_length"),
            ("avg_helpful_votes_by_rating", "avg_helpful_votes"),
        ):
            parts.append(
                avg.select(
                    F.lit(chart).alias("chart"),
                    F.col("star_rating").alias("position"),
                    F.col("star_rating").cast("string").alias("category"),
                    F.col(column).cast("double").alias("value"),
                )
            )
    dist = read_report(spark, f"{reports_dir}/rating_distribution", reports.report_schema("rating_distribution"))
    if dist is not None:
        parts.append(
            dist.select(
                F.lit("rating_distribution").alias("chart"),
                F.col("star_rating").alias("position"),
                F.col("star_rating").cast("string").alias("category"),
                F.col("count").cast("double").alias("value"),
            )
        )
    verified = read_report(
        spark, f"{reports_dir}/verified_distribution", reports.report_schema("verified_distribution")
    )
    if verified is not None:
        total = verified.select(F.sum("count")).scalar()
        label = F.when(F.col("verified_purchase") == "Y", F.lit("verified")).otherwise(
            F.lit("unverified")
        )
        parts.append(
            verified.select(
                F.lit("verified_share").alias("chart"),
                F.lit(None).cast("int").alias("position"),
                F.concat_ws(": ", label, F.coalesce("verified_purchase", F.lit("NULL"))).alias("category"),
                (F.col("count") * 100.0 / total).alias("value"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "chart string, position int, category string, value double")
    return reduce(DataFrame.unionByName, parts)


def chart_inputs(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Chart data from report folders; without ``reports_dir`` the reports are written first."""
    if reports_dir is None:
        reports_dir = scratch_path(spark, "eda")
        write_eda_reports(load_table(spark, tables_dir, SILVER), reports_dir)
    return chart_data(spark, reports_dir)


def publish_tsv(
    lines: DataFrame,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    skipped_path: str | None = None,
) -> None:
    """Publish every well-formed TSV line as one keyless JSON message of strings.

    Member names are each file's header names verbatim. The message headers carry the line's
    file and line number. Each skipped line (wrong field count) is logged with its file, line
    number and field count by the executor that reads it, and written to ``skipped_path`` when
    given; the Spark driver logs the number of skipped lines of the files that have most of them.
    Lines are read twice, once for those to skip and once for the messages.
    """
    spark = lines.sparkSession
    staged = scratch_path(spark, "skipped-lines")
    tsv.rejected_lines(lines).write.parquet(staged)
    rejects = spark.read.parquet(staged)

    def log_skipped(rows):
        skipped_log = logging.getLogger("reviewlake.tsv")
        for r in rows:
            skipped_log.warning(
                "Skipped line %d of %s: %d fields, the header has %d",
                r["line_no"], r["source_file"], r["field_count"], r["header_count"],
            )

    try:
        rejects.foreachPartition(log_skipped)
        if skipped_path:
            rejects.write.mode("append").parquet(skipped_path)
        per_file = rejects.groupBy("source_file").agg(F.count("*").alias("n"))
        for row in per_file.orderBy(F.desc("n"), "source_file").take(LOGGED_FILES):
            log.warning("Skipped %d lines of %s with a wrong field count", row["n"], row["source_file"])
    finally:
        remove_own_folder(spark, staged)
    encoded = tsv.encode_reviews(lines).select(
        "value",
        F.array(
            F.struct(F.lit("source_file").alias("key"), F.col("source_file").cast("binary").alias("value")),
            F.struct(F.lit("line_no").alias("key"), F.col("line_no").cast("string").cast("binary").alias("value")),
        ).alias("headers"),
    )
    publish(encoded, topic, bootstrap_servers=bootstrap_servers, folder=folder)


def tsv_to_topic(
    spark: SparkSession,
    tables_dir: str,
    topic: str = REVIEW_TOPIC,
    folder: str | None = None,
) -> DataFrame:
    """Publish the stored TSV lines to the review topic and read the messages back.

    Raises ``FileNotFoundError`` when the lines table is missing. Without brokers the topic is a
    folder of record files.
    """
    source = table_path(tables_dir, TSV_LINES)
    if not path_exists(spark, source):
        raise FileNotFoundError(source)
    base = folder or scratch_path(spark, "topic")
    publish_tsv(
        spark.read.parquet(source), topic, folder=f"{base}/records", skipped_path=f"{base}/skipped"
    )
    records = read_topic(spark, topic, folder=f"{base}/records")
    return records.select(
        header_value("source_file").alias("source_file"),
        header_value("line_no").cast("bigint").alias("line_no"),
        F.col("value").cast("string").alias("value"),
    )


def backfill_silver(lines: DataFrame, silver_path: str) -> None:
    """Append TSV reviews to a silver Parquet table, cleaned exactly as topic messages are.

    Files that an earlier call has loaded, by their name, are left out, so a load can be repeated.
    Rows and the names of their files are written aside and then appear together, by one rename; a
    load that broke off leaves nothing behind that readers see.
    """
    spark = lines.sparkSession
    target = f"{silver_path.rstrip('/')}/{BACKFILLED}"
    earlier = [f"{target}/{name}/{LOADED_FILES}" for name in list_folders(spark, target)]
    if earlier := [path for path in earlier if path_exists(spark, path)]:
        lines = lines.join(spark.read.parquet(*earlier), "source_file", "left_anti")
    load = f"load-{uuid.uuid4().hex[:12]}"
    unfinished = f"{silver_path.rstrip('/')}/_unfinished/{load}"
    clean.to_silver(tsv.parse_reviews(lines).select(*RAW_FIELDS)).write.parquet(unfinished)
    lines.select("source_file").distinct().coalesce(1).write.parquet(f"{unfinished}/{LOADED_FILES}")
    move_folder(spark, unfinished, f"{target}/{load}")


def tsv_backfill_silver(
    spark: SparkSession, tables_dir: str, silver_path: str | None = None
) -> DataFrame:
    """Load the stored TSV lines into a silver table and return that table."""
    silver_path = silver_path or f"{scratch_path(spark, 'backfill')}/silver"
    backfill_silver(load_table(spark, tables_dir, TSV_LINES), silver_path)
    return read_review_table(spark, silver_path)


# DuckDB statements stating the same results over views named after the tables.

TABLE_LOAD_SQL = "SELECT * FROM review_silver"
GOLD_BUILD_SQL = _features.GOLD_FEATURES_SQL
GOLD_ROUNDTRIP_SQL = _features.GOLD_FEATURES_SQL
REPORT_ROUNDTRIP_SQL = _reports.VERIFIED_DISTRIBUTION_SQL
TSV_BACKFILL_SILVER_SQL = _ingest.TSV_SILVER_SQL
TSV_TO_TOPIC_SQL = _ingest.JSON_ENCODE_SQL
EDA_REPORTS_SQL = """
SELECT 'summary' AS report_name, 4::BIGINT AS row_count
UNION ALL SELECT 'numeric_stats', 5
UNION ALL SELECT 'missing_values', 17
UNION ALL SELECT 'rating_distribution', count(DISTINCT star_rating)
  + max(CASE WHEN star_rating IS NULL THEN 1 ELSE 0 END) FROM review_silver
UNION ALL SELECT 'verified_distribution', count(DISTINCT verified_purchase)
  + max(CASE WHEN verified_purchase IS NULL THEN 1 ELSE 0 END) FROM review_silver
UNION ALL SELECT 'vine_distribution', count(DISTINCT vine)
  + max(CASE WHEN vine IS NULL THEN 1 ELSE 0 END) FROM review_silver
UNION ALL SELECT 'monthly_reviews', count(DISTINCT strftime(review_date, '%Y-%m'))
  + max(CASE WHEN review_date IS NULL THEN 1 ELSE 0 END) FROM review_silver
UNION ALL SELECT 'top_products', least(10, count(DISTINCT product_id)
  + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)) FROM review_silver
UNION ALL SELECT 'top_customers', least(10, count(DISTINCT customer_id)
  + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)) FROM review_silver
UNION ALL SELECT 'avg_votes_by_rating', count(DISTINCT star_rating)
  + max(CASE WHEN star_rating IS NULL THEN 1 ELSE 0 END) FROM review_silver
"""

_DISPLAY_ORDER_SQL = {
    "summary": ("metric", "value", "list_position(['total_records', 'distinct_reviews', 'distinct_products', 'distinct_customers'], metric)"),
    "numeric_stats": ("summary", "star_rating", "list_position(['count', 'mean', 'stddev', 'min', 'max'], summary)"),
    "missing_values": ("column_name", "missing_count", "missing_count DESC, column_name"),
    "rating_distribution": ("star_rating", "count", "star_rating NULLS FIRST"),
    "verified_distribution": ("verified_purchase", "count", "count DESC, verified_purchase NULLS FIRST"),
    "vine_distribution": ("vine", "count", "count DESC, vine NULLS FIRST"),
    "monthly_reviews": ("review_month", "count", "review_month NULLS FIRST"),
    "top_products": ("product_id", "count", "count DESC, product_id NULLS FIRST"),
    "top_customers": ("customer_id", "count", "count DESC, customer_id NULLS FIRST"),
    "avg_votes_by_rating": ("star_rating", "avg_helpful_votes", "star_rating NULLS FIRST"),
}
REPORT_DISPLAY_SQL = "\nUNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{name}' AS report_name, (row_number() OVER (ORDER BY {order}))::INTEGER AS position,
         {key}::VARCHAR AS row_key, {value}::DOUBLE AS row_value
  FROM ({getattr(_reports, name.upper() + '_SQL')})) WHERE position <= 20"""
    for name, (key, value, order) in _DISPLAY_ORDER_SQL.items()
)
