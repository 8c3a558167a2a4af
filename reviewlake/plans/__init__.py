"""Ready-made jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs from that folder
(``<tables_dir>/<name>.parquet``) and returns a lazy result DataFrame. Module-level ``*_SQL``
constants state the same results in DuckDB SQL over views named after the tables; the test
suite runs both and compares them.
"""
