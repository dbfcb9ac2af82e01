"""Types of unknown CSV follow from all values, and the saved table keeps them."""

import math
import os

from tidewater.session import scratch_path
from tidewater.sources import inference

# made up for the test: one column per kind of trap
CSV = """whole,big,number,text,none,mixed,signed
1,9223372036854775807,1.5,"a ""quoted"", b",,1,+3
2,9223372036854775808,-inf," two
lines ",NaN,x,-4
,5,1e3,É,"",NaN,0
2,5,.5,é,,2,
"""


def test_types_and_values_of_an_unknown_csv(spark):
    root = scratch_path(spark, "unknown").removeprefix("file:")
    os.makedirs(root)
    with open(f"{root}/in.csv", "w", encoding="utf-8") as f:
        f.write(CSV)
    report = inference.load_untyped_csv(spark, f"{root}/in.csv", f"{root}/typed").orderBy("position").collect()
    assert [tuple(r) for r in report] == [
        (1, "whole", "bigint", 1, 2),
        (2, "big", "double", 0, 2),
        (3, "number", "double", 0, 4),
        (4, "text", "string", 0, 4),
        (5, "none", "string", 4, 0),
        (6, "mixed", "string", 1, 3),
        (7, "signed", "bigint", 1, 3),
    ]
    rows = {r["text"]: tuple(r) for r in spark.read.parquet(f"{root}/typed").collect()}
    assert rows[" two\nlines "] == (2, 2.0**63, -math.inf, " two\nlines ", None, "x", -4)
    assert rows['a "quoted", b'][6] == 3 and rows["É"][0] is None
