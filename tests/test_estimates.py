"""Forecast and price model measured on held-out data against simple baselines."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from mintscope import jobs
from mintscope.plans import forecast
from mintscope.plans.rollups import collections_daily


def test_forecast_beats_zero_and_covers_every_collection(spark, data_dir):
    sales = jobs._db(spark, f"{data_dir}/sf0.1").sales
    daily = collections_daily(sales).select("collection_id", "bucket", "volume")
    cut = datetime(2021, 12, 1)
    past = daily.filter(F.col("bucket") < F.lit(cut))
    got = forecast.forecast_daily_counts(past, start=cut)
    assert got.count() == past.select("collection_id").distinct().count() * 7
    actual = daily.filter(
        (F.col("bucket") >= F.lit(cut)) & (F.col("bucket") < F.lit(datetime(2021, 12, 8)))
    ).withColumnRenamed("bucket", "day")
    scored = got.join(actual, ["collection_id", "day"], "left").fillna(0, subset=["volume"])
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_volume") - F.col("volume"))).alias("model"),
        F.avg(F.col("volume")).alias("zero"),
    ).first()
    assert errors.model < errors.zero
