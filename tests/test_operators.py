"""Generic operators on small hand-made frames with odd rows, against pandas where it defines them."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from orchard.functions.expressions import between_time, floor_divide, name_title, parse_int_date, value_class
from orchard.operators import profile as pr
from orchard.operators import relational as rel
from orchard.operators import reshape as rs
from orchard.operators import windows as wn


def test_date_slice_partial_end_includes_whole_year(spark):
    rows = [(dt.datetime(1949, 12, 31, 23),), (dt.datetime(1950, 12, 31, 23, 59),), (dt.datetime(1951, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r.ts for r in rel.date_slice(df, "ts", "1950", "1950").collect()]
    assert got == [dt.datetime(1950, 12, 31, 23, 59)]


def test_between_time_edges(spark):
    rows = [(dt.datetime(2020, 1, 1, 16, 0, 0),), (dt.datetime(2020, 1, 1, 16, 0, 1),), (dt.datetime(2020, 1, 1, 10, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = sorted(r.ts.hour * 100 + r.ts.second for r in df.where(between_time("ts", "10:00:00", "16:00:00")).collect())
    assert got == [1000, 1600]


def test_name_title_and_floor_divide(spark):
    # Made-up names, including one without a comma and one with nothing after it.
    df = spark.createDataFrame([("Smith, Mrs. Ann",), ("Brown,  Dr. X",), ("NoComma Mr. Y",), ("Trail,",), (None,)], "n string")
    assert [r.t for r in df.select(name_title("n").alias("t")).collect()] == ["Mrs.", "Dr.", None, None, None]
    v = spark.createDataFrame([(-7,), (7,)], "x int").select(floor_divide("x", 2).alias("q")).collect()
    assert [r.q for r in v] == [-4, 3]


def test_value_class_edges(spark):
    df = spark.createDataFrame([(-9.0,), (-3.5,), (0.0,), (3.5,), (9.0,), (None,)], "a double")
    got = [r.c for r in df.select(value_class("a", -3.5, 3.5, 11).alias("c")).collect()]
    assert got == [0, 0, 5, 10, 10, None]


def test_parse_int_date_rejects_impossible(spark):
    df = spark.createDataFrame([(20200229,), (20190229,), (19500101,)], "d int")
    got = [r.x for r in df.select(parse_int_date("d").alias("x")).collect()]
    assert got == [dt.date(2020, 2, 29), None, dt.date(1950, 1, 1)]


def test_global_running_sum_matches_cumsum(spark):
    rng = np.random.default_rng(4)
    vals = rng.choice(1000, size=300, replace=False).astype(float)
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "s double, c int")
    got = {r.s: r.cum_c for r in wn.global_running_sum(df, "s", ["c"], descending=True, buckets=7).collect()}
    order = sorted(zip(vals, [i % 3 for i in range(300)]), reverse=True)
    run = 0
    for s, c in order:
        run += c
        assert got[s] == run


def test_histogram_last_bin_closed_and_constant(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 10.0), (1, 5.0), (2, 3.0), (2, 3.0), (3, None)], "g int, x double")
    rows = {(r.g, r.bin): r.n for r in pr.histogram(df, "x", 4, ["g"]).collect()}
    assert rows[(1, 1)] == 1 and rows[(1, 3)] == 1 and rows[(1, 4)] == 1 and rows[(1, 2)] == 0
    assert sum(v for (g, _), v in rows.items() if g == 2) == 2
    assert not any(g == 3 for g, _ in rows)


def test_wide_long_round_trip(spark):
    wide = spark.createDataFrame([("a", 1.0, None), ("b", None, 2.0)], "country string, `1995` double, `1996` double")
    long = rs.wide_to_long(wide, ["country"], ["1995", "1996"], "year", "v")
    assert sorted(tuple(r) for r in long.collect()) == [("a", "1995", 1.0), ("b", "1996", 2.0)]
    back = rs.long_to_wide(long, ["country"], "year", "v", ["1995", "1996"], prefix="y")
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1.0, None), ("b", None, 2.0)]


def test_positional_join_and_slices(spark):
    a = spark.createDataFrame([("k", 3, "x"), ("k", 1, "y"), ("j", 1, "z")], "key string, t int, a string")
    b = spark.createDataFrame([("k", 10, 1.0), ("k", 20, 2.0)], "key string, u int, b double")
    got = sorted((r.a, r.b) for r in rel.positional_join(a, b, ["key"], "t", "u").collect())
    assert got == [("x", 2.0), ("y", 1.0)]
    nums = spark.range(10)
    assert [r.id for r in rel.row_slice(nums, 2, 5, ["id"]).collect()] == [2, 3, 4]
    assert [r.id for r in rel.tail(nums, 3, ["id"]).collect()] == [7, 8, 9]


def test_audits_on_odd_keys(spark):
    df = spark.createDataFrame([("A",), ("A",), (None,), ("a",), ("B ",)], "k string")
    got = sorted(((r.key_value, r.occurrences, r.problem) for r in rel.audit_primary_key(df, "t", "k").collect()), key=str)
    assert got == [("A", 2, "duplicate"), (None, 1, "null")]
    parent = spark.createDataFrame([("A",), ("B",)], "k string")
    orphans = sorted((r.child_value, r.child_rows) for r in rel.audit_foreign_key(df, "k", parent, "k", "r").collect())
    assert orphans == [("B ", 1), ("a", 1)]


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "x double, c double, y double")
    r = {(row.x, row.y): row.r for row in pr.correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert r[("x", "c")] is None and r[("x", "x")] == 1.0 and r[("x", "y")] == r[("y", "x")]
