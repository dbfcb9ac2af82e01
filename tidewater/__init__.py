"""tidewater: DataFrame-first jobs for time series, streams, nested API data,
warehouse publishing and tabular models on Apache Spark.

Subpackages:

- ``sources``   readers and writers (Parquet tables, CSV, zip archives, REST, JDBC, topics)
- ``functions`` column expressions (payload parsing, UTF-8 decoding, date and mark labels)
- ``operators`` DataFrame -> DataFrame operators (as-of joins, bridges, upserts, ledger)
- ``streaming`` Structured Streaming jobs (hourly sums, raw archive, landed files)
- ``ml``        feature preparation, models and metrics on MLlib
- ``plans``     end-to-end jobs that bind tables to operators
"""

__all__ = ["session"]
