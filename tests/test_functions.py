import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions import marks, paths
from tidewater.ml import features as feat
from tidewater.operators import relational, upsert


def test_timestamp_text_formats(spark):
    df = spark.createDataFrame([("2024-01-02T03:04:05.123456",), ("2024-01-02T03:04:05",), ("01/01/1990",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(marks.parse_timestamp_text("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[2] == dt.datetime(1990, 1, 1)
    assert got[3] is None and got[4] is None


def test_mark_label_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10T23:59:59.999999Z",)], "t string").select(F.to_timestamp("t").alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(marks.mark_label("ts"), marks.mark_millis("ts"), marks.utc_hour("ts"), marks.utc_date("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == "2024-03-10T23:59:59"
    assert row[1] == int(dt.datetime(2024, 3, 10, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp()) * 1000
    assert row[2] == 23 and row[3] == dt.date(2024, 3, 10)


def test_path_functions(spark):
    df = spark.createDataFrame([("in_progress/2024/a.json", 7)], "p string, id long")
    row = df.select(
        paths.basename("p"), paths.template("/api/audits/{id}/areas", id=F.col("id")), paths.replace_prefix("p", "in_progress/", "completed/")
    ).first()
    assert tuple(row) == ("a.json", "/api/audits/7/areas", "completed/2024/a.json")


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, None), (None, None), (2, "x")], "a int, b string")
    assert relational.drop_empty_rows(df).count() == 2
    aligned = relational.align_columns(df, ["b", "c", "a"])
    assert aligned.columns == ["b", "c", "a"] and aligned.first()["c"] == 0
    other = spark.createDataFrame([(3, 1.5)], "a int, d double")
    u = relational.union_by_name([df, other, df])
    assert u.count() == 7 and u.columns == ["a", "b", "d"]
    ids = df.select(upsert.document_id(["a", "b"]).alias("id")).collect()
    assert len({r.id for r in ids}) == 3


def test_keyed_upsert_is_idempotent_and_null_safe(spark):
    cur = spark.createDataFrame([(1, None, "old"), (2, "k", "keep")], "a int, b string, v string")
    inc = spark.createDataFrame([(1, None, "new"), (3, "z", "ins"), (3, "z", "ins")], "a int, b string, v string")
    once = upsert.keyed_upsert(cur, inc, ["a", "b"])
    twice = upsert.keyed_upsert(once, inc, ["a", "b"])
    want = {(1, None, "new"), (2, "k", "keep"), (3, "z", "ins")}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}
    assert once.count() == 3


def test_split_unit_matches_documented_value(spark):
    u = spark.range(1).select(feat.split_unit(42, F.lit(7))).first()[0]
    assert u * 2**32 == 1409445407
