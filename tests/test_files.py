"""CSV keeps every text as it is."""

from tidewater.session import scratch_path
from tidewater.sources import files

# made-up texts for the test: line breaks of all kinds come first in a file, and texts of NULs alone
TEXTS = ["a\r\nb", "\r", "\n", "", None, "\x00", "\x00\x00", "a\x00", "\x00a", ' "q", ', '""', "\\", "é\t"]


def test_csv_round_trip_of_odd_texts(spark):
    for order in (TEXTS, TEXTS[::-1]):
        path = scratch_path(spark, "odd-texts")
        df = spark.createDataFrame(list(enumerate(order)), "i int, t string").coalesce(1)
        files.write_csv(df, path)
        assert {r["i"]: r["t"] for r in files.read_csv(spark, path, df.schema).collect()} == dict(enumerate(order))
