"""Command line for the review jobs, for ``python -m reviewlake`` or ``spark-submit``.

Commands:

- ``publish``: publish raw TSV review files to the review topic (Kafka or a record folder).
- ``ingest``: run the streaming ingest (silver append plus live rating counts) on the topic.
- ``backfill``: load raw TSV review files straight into a silver table.
- ``reports``: write the ten exploratory CSV reports for a silver table.
- ``gold``: build the gold feature table from a silver table.
- ``train``: train, evaluate and select the rating classifiers on a silver table.
- ``run``: run any named job over a folder of tables and show or store its result.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are given to
``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import features as feat
from reviewlake.operators import training as tm
from reviewlake.operators import training_rows as tr
from reviewlake.plans import (
    approx,
    evaluation,
    features,
    ingest,
    jobs,
    models,
    silver_reports,
    streams,
)
from reviewlake.sources import tsv
from reviewlake.sources.tables import read_review_table
from reviewlake.streaming import ingest as stream_ingest
from reviewlake.streaming.positions import subscribe

# Jobs that ``run`` can start by name: every public job function of the plan modules.
_PLAN_MODULES = [silver_reports, approx, features, ingest, evaluation, jobs, streams, models]


def job_names() -> dict:
    names = {}
    for module in _PLAN_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    names[name] = fn
    return names


def _emit(df: DataFrame, output: str | None, fmt: str) -> None:
    if output is None:
        df.show(50, truncate=False)
    elif fmt == "csv":
        df.write.mode("overwrite").option("header", "true").csv(output)
    else:
        df.write.mode("overwrite").parquet(output)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reviewlake", description="Product-review jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a named job over a folder of tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="where to store the result (default: show it)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    pub = sub.add_parser("publish", help="publish raw TSV review files to the topic")
    pub.add_argument("files", nargs="+")
    pub.add_argument("--topic", default=jobs.REVIEW_TOPIC)
    pub.add_argument("--bootstrap-servers")
    pub.add_argument("--folder", help="record folder used as the topic without Kafka")
    pub.add_argument("--skipped", help="table of skipped lines")

    ing = sub.add_parser("ingest", help="stream topic messages into silver with live counts")
    ing.add_argument("--topic", default=jobs.REVIEW_TOPIC)
    ing.add_argument("--bootstrap-servers")
    ing.add_argument("--path", help="record files to stream without Kafka (folder or pattern)")
    ing.add_argument("--starting-offsets", default="earliest",
                     help="where a new query starts; 'latest' skips records already on the topic")
    ing.add_argument("--max-offsets-per-trigger", type=int,
                     help="upper bound on records per micro-batch when catching up")
    ing.add_argument("--max-files-per-trigger", type=int,
                     help="upper bound on record files per micro-batch without Kafka")
    ing.add_argument("--silver", required=True)
    ing.add_argument("--checkpoints", required=True)
    ing.add_argument("--trigger", default="10 seconds",
                     help="'availableNow', 'once' or a processing interval")
    ing.add_argument("--counts-name", default="rating_counts")

    back = sub.add_parser("backfill", help="load raw TSV review files into a silver table")
    back.add_argument("files", nargs="+")
    back.add_argument("--silver", required=True)

    rep = sub.add_parser("reports", help="write the exploratory reports of a silver table")
    rep.add_argument("--silver", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--show", action="store_true")

    gold = sub.add_parser("gold", help="build the gold feature table")
    gold.add_argument("--silver", required=True)
    gold.add_argument("--gold", required=True)
    gold.add_argument("--rows-per-file", type=int, default=200_000)
    gold.add_argument("--with-ids", action="store_true", help="keep review ids, which training needs")

    train = sub.add_parser("train", help="train and select the rating classifiers")
    source = train.add_mutually_exclusive_group(required=True)
    source.add_argument("--silver")
    source.add_argument("--gold", help="stored gold table with review ids (see gold --with-ids)")
    train.add_argument("--out", required=True)
    train.add_argument("--registry-name", default="review_rating_classifier")
    train.add_argument("--per-category", action="store_true",
                       help="train and select separately within each product category")
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reviewlake-{args.command}").getOrCreate()

    if args.command == "run":
        names = job_names()
        if args.job not in names:
            raise SystemExit(f"Unknown job {args.job!r}; known jobs: {', '.join(sorted(names))}")
        _emit(names[args.job](spark, args.tables_dir), args.output, args.format)
    elif args.command == "publish":
        lines = tsv.read_tsv_files(spark, args.files)
        jobs.publish_tsv(lines, args.topic, bootstrap_servers=args.bootstrap_servers,
                         folder=args.folder, skipped_path=args.skipped)
    elif args.command == "ingest":
        messages = subscribe(spark, args.checkpoints, args.starting_offsets, topic=args.topic,
                             path=args.path, bootstrap_servers=args.bootstrap_servers,
                             max_files_per_trigger=args.max_files_per_trigger,
                             max_offsets_per_trigger=args.max_offsets_per_trigger)
        queries = stream_ingest.start_ingest(messages, args.silver, args.checkpoints,
                                             args.counts_name, args.trigger)
        stream_ingest.await_all(queries)
    elif args.command == "backfill":
        jobs.backfill_silver(tsv.read_tsv_files(spark, args.files), args.silver)
    elif args.command == "reports":
        jobs.write_eda_reports(read_review_table(spark, args.silver), args.out, show=args.show)
    elif args.command == "gold":
        jobs.build_gold(spark, args.silver, args.gold, args.rows_per_file,
                        keep=("review_id",) if args.with_ids else ())
    elif args.command == "train":
        if args.gold and args.per_category:
            raise SystemExit("Training per category needs --silver.")
        if args.per_category:
            silver = read_review_table(spark, args.silver)
            gold = feat.gold_features_by_group(
                silver, "product_category", keep=["review_id", "product_category"]
            )
            rows = tr.training_rows(gold, validate=False)
            tr.check_label_range(rows)
            grouped = tm.train_per_group(rows, "product_category", args.out)
            grouped.skipped.show(truncate=False)
            grouped.results.show(100, truncate=False)
        else:
            gold = (
                spark.read.parquet(args.gold)
                if args.gold
                else feat.gold_features(read_review_table(spark, args.silver), keep=["review_id"])
            )
            rows = tr.training_rows(gold)
            outcome = tm.train_and_select(rows, args.out, registry_name=args.registry_name)
            outcome.results.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
