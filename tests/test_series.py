import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplytics.functions import minutes as M
from shoplytics.functions import numbers as N
from shoplytics.operators import series as S
from shoplytics.plans import series_cleaning as sc

SCHEMA = "series_id long, shop_id string, seq long, pv double"


def frame(spark, values, shop="s", start=0):
    return spark.createDataFrame([(start + i, shop, 10 * i + 3, v) for i, v in enumerate(values)], SCHEMA)


@pytest.mark.parametrize("method", ["split", "window"])
def test_trailing_mean_example(spark, method):
    df = S.trailing_mean(frame(spark, [3.0, 6.0, 9.0, 12.0, 1.0]), "pv", ["shop_id"], "seq",
                         method=method, bucket_width=16)
    rows = df.orderBy("seq").collect()
    assert [r.trailing_mean for r in rows] == [0.0, 3.0, 4.5, 6.0, 9.0]
    flags = [S.above_trailing_mean(F.lit(r.pv), F.lit(r.trailing_mean)) for r in rows]
    got = spark.range(1).select(*[f.alias(f"f{i}") for i, f in enumerate(flags)]).collect()[0]
    assert list(got) == [True, True, True, True, False]


@pytest.mark.parametrize("method", ["split", "window"])
def test_impute_example(spark, method):
    vals = [-1.0, 3.0, -1.0, 6.0, -1.0, 9.0, 12.0, -1.0, -1.0]
    df = S.impute_sentinel(frame(spark, vals), "pv", ["shop_id"], "seq",
                           sentinel=-1.0, default=99.0, method=method, bucket_width=16)
    rows = df.orderBy("seq").collect()
    assert [r.pv_filled for r in rows] == [99.0, 3.0, 3.0, 6.0, 4.5, 9.0, 12.0, 9.0, 9.0]
    assert [r.imputed for r in rows] == [v == -1.0 for v in vals]


def list_trailing(values, cap=3):
    out = []
    for i in range(len(values)):
        prev = [v for v in values[max(0, i - cap):i] if v is not None]
        out.append(sum(prev) / len(prev) if prev else 0.0)
    return out


def list_impute(values, sentinel=-1.0, default=0.0, cap=3):
    valid, out = [], []
    for v in values:
        if v is not None and v != sentinel:
            out.append(v)
            valid.append(v)
        else:
            recent = valid[-cap:]
            out.append(sum(recent) / len(recent) if recent else default)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from([-1.0]), st.integers(0, 50).map(float)), min_size=1, max_size=40))
def test_split_matches_list_model(spark, values):
    # Tiny buckets force many bucket boundaries inside one shop.
    df = frame(spark, values)
    tm = S.trailing_mean(df, "pv", ["shop_id"], "seq", bucket_width=7).orderBy("seq").collect()
    assert [r.trailing_mean for r in tm] == pytest.approx(list_trailing(values))
    im = S.impute_sentinel(df, "pv", ["shop_id"], "seq", bucket_width=7).orderBy("seq").collect()
    assert [r.pv_filled for r in im] == pytest.approx(list_impute(values))


def test_cleaning_is_the_same_across_buckets(spark):
    # Made-up readings with long gaps, so that buckets look back over several others.
    values = [5.0, None, -1.0, 8.0, *[-1.0] * 9, 2.0, 9.0, -1.0, -1.0, 40.0, None, 1.0, 3.0, -1.0] * 3
    df = frame(spark, values).selectExpr("*", "'7' amt_text", "'202401010000' stat_minute")
    whole = sc.clean_series(df, method="window").orderBy("seq").collect()
    for width in (1, 25, 70):
        assert sc.clean_series(df, bucket_width=width).orderBy("seq").collect() == whole


def test_minute_key_examples(spark):
    keys = ["197001010000", "201502281230", "201502301200", "201513011200", "junk"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(M.minute_key_epoch("k").alias("e"), M.epoch_minute_key(M.minute_key_epoch("k")).alias("b")).collect()
    assert [r.e for r in rows] == [0, 1425126600, 1425297600, 1451649600, None]
    assert [r.b for r in rows] == ["197001010000", "201502281230", "201503021200", "201601011200", None]


def test_number_examples(spark):
    texts = ["-3.9", " 7 ", "2.5f", "1e12", "-Infinity", "NaN", "nan", "inf", "true", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(N.coerce_double("t", -5.0).alias("d"), N.coerce_int("t", -5).alias("i")).collect()
    assert [r.i for r in rows] == [-3, 7, 2, 2147483647, -2147483648, 0, -5, -5, -5, -5, -5]
    d = [r.d for r in rows]
    assert d[:5] == [-3.9, 7.0, 2.5, 1e12, float("-inf")] and d[5] != d[5] and d[6:] == [-5.0] * 5


def test_strict_minute_keys_fail(spark, odd):
    with pytest.raises(Exception):
        sc.minute_keys_to_timestamps(spark, odd, strict=True).collect()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4102444799), min_size=1, max_size=30))
def test_minute_keys_round_trip(spark, epochs):
    df = spark.createDataFrame([(e,) for e in epochs], "e long")
    rows = df.select("e", M.epoch_minute_key("e").alias("key")).select(
        "e", "key", M.minute_key_epoch("key").alias("back"), M.is_calendar_minute("key").alias("real")).collect()
    for r in rows:
        assert r.back == r.e - r.e % 60
        assert r.real


def test_numbers_followed_by_a_line_break_are_no_numbers(spark):
    from shoplytics.functions.numbers import parse_java_double
    from shoplytics.functions.page_types import page_type_int

    row = spark.createDataFrame([("16\n", "7 ")], "page string, amount string") \
        .select(page_type_int("page"), parse_java_double("amount")).first()
    assert tuple(row) == (None, None)
