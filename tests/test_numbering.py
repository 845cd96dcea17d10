"""Row numbers over many partitions against a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockflow.operators.numbering import numbered


def test_numbers_follow_the_order_without_gaps(spark):
    pick = random.Random(1)
    rows = [(pick.randint(0, 300), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "score int, id int").repartition(7)
    got = numbered(df, [F.desc("score"), F.col("id")], "no").collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [(r.score, r.id) for r in sorted(got, key=lambda r: r.no)] == expected
    assert sorted(r.no for r in got) == list(range(1, 2001))


def test_numbers_start_anew_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in "ab" for i in (3, 1, 2, None)], "kind string, at int")
    got = {(r.kind, r.at): r.no for r in numbered(df, ["at"], "no", by="kind").collect()}
    assert got == {(g, at): no for g in "ab" for no, at in enumerate([None, 1, 2, 3], 1)}


def test_an_empty_table_stays_empty(spark):
    assert numbered(spark.createDataFrame([], "at int"), ["at"], "no").count() == 0
