"""Scalar functions: known hash keys and calendar tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from vaultspark.functions.keys import hash_key


def test_hash_keys_have_their_documented_values(spark):
    df = spark.createDataFrame([(1, 10)], "a bigint, b bigint").select(
        hash_key("a").alias("h1"),
        hash_key("b").alias("h10"),
        hash_key("a", "b").alias("h1_10"),
        hash_key("b", "a").alias("h10_1"),
        hash_key(F.col("a"), F.lit(None).cast("bigint")).alias("h1_null"),
        hash_key(F.lit(None).cast("bigint"), F.col("a")).alias("hnull_1"),
        hash_key(hash_key("a"), hash_key("b")).alias("nested"),
    )
    assert df.first().asDict() == {
        "h1": 886263699231969848,
        "h10": 954081726591288357,
        "h1_10": 63231724678710227,
        "h10_1": 448854190626404665,
        "h1_null": 598444708438393757,
        "hnull_1": 119162506124987855,
        "nested": 131483131286697603,
    }


def test_percentages_round_once(spark):
    from vaultspark.functions.numeric import ratio_percent

    rows = spark.createDataFrame([(100, 200_001), (23, 80), (1, 0), (None, 3), (200_001, 200_001)], "a bigint, b bigint")
    assert [r[0] for r in rows.select(ratio_percent("a", "b")).collect()] == [0.0, 28.8, None, None, 100.0]
