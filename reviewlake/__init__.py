"""Review analytics on Spark.

The package turns a feed of product reviews (topic messages or tab-separated files) into a typed
silver table, reports on it, derives model features, and trains, evaluates and selects rating
classifiers. Every step is a DataFrame transformation, so Catalyst plans it and the same code runs
on a laptop session or a large cluster.

Layout:

- ``functions``: column expressions (lenient number and date parsing, text measures, flags).
- ``sources``: topic messages, TSV lines, stored tables and CSV reports.
- ``operators``: DataFrame-to-DataFrame steps (cleaning, reports, features, evaluation, training).
- ``streaming``: the Structured Streaming ingest and live counts.
- ``plans``: ready-made jobs that read a folder of tables and return a result DataFrame.
- ``cli``: the command line (``python -m reviewlake``) for publishing, streaming ingest, backfill,
  reports, gold, training and any named job.
"""

__version__ = "0.1.0"
