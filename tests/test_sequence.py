"""The partition-stitched previous row equals a per-key lag."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mintscope.operators.sequence import with_previous


def test_previous_row_with_a_hot_key(spark):
    rng = random.Random(11)
    # Key 1 holds most rows so that it spans several range partitions.
    rows = [(i, 1 if rng.random() < 0.6 else rng.randint(2, 40), rng.randint(0, 300)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, k bigint, t bigint").repartition(9)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = {r.id: r.prev_t for r in with_previous(df, "k", ["t", "id"], ["t"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = {r.id: r.p for r in df.select("id", F.lag("t").over(w).alias("p")).collect()}
    assert got == want
