"""What the market's history tells: circular trading, a price index, owners, rare traits and returning buyers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mintscope.functions.timebucket import week_bucket
from mintscope.operators.circles import strong_components
from mintscope.operators.ranking import global_row_number
from mintscope.operators.sequence import with_previous, with_runs
from mintscope.sources.warehouse import Warehouse


def _eth_price():
    """The price of a sale paid in ETH, else null."""
    return F.when(F.col("payment_symbol") == "ETH", F.col("total_price"))


def collection_wash_trading(db: Warehouse) -> DataFrame:
    """Per collection, sales between accounts that its sales connect in a circle, and their share of its ETH volume.

    Two accounts are in one circle if each can reach the other by following the collection's
    sales from seller to winner.  Repeated sales between two accounts are added up before
    the circles are sought and before they are joined with them.
    """
    pairs = (
        db.sales.filter("collection_id is not null")
        .groupBy(F.col("collection_id").alias("graph"), F.col("seller_account").alias("src"), F.col("winner_account").alias("dst"))
        .agg(F.count("*").alias("n"), F.sum(_eth_price()).alias("eth"))
        .checkpoint()
    )
    circles = strong_components(pairs).checkpoint()
    sellers, winners = circles.toDF("graph", "src", "src_circle"), circles.toDF("graph", "dst", "dst_circle")
    inside = F.coalesce((F.col("src_circle") == F.col("dst_circle")) & (F.col("src") != F.col("dst")), F.lit(False))
    zero = F.lit(0.0)
    totals = (
        pairs.join(sellers, ["graph", "src"], "left")
        .join(winners, ["graph", "dst"], "left")
        .groupBy("graph")
        .agg(
            F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("circle_sales"),
            F.sum("n").alias("sales"),
            F.coalesce(F.sum(F.when(inside, F.col("eth"))), zero).alias("circle_volume_eth"),
            F.coalesce(F.sum("eth"), zero).alias("volume_eth"),
        )
    )
    sizes = circles.groupBy("graph", "circle").count().groupBy("graph").agg(
        F.count("*").alias("circles"), F.sum("count").alias("circle_accounts")
    )
    slugs = db.collections.select(F.col("id").alias("graph"), "slug")
    return totals.join(sizes, "graph", "left").join(slugs, "graph", "left").select(
        F.col("graph").alias("collection_id"),
        "slug",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("circles", "circle_accounts", "circle_sales", "sales")),
        "circle_volume_eth",
        "volume_eth",
        F.when(F.col("volume_eth") != 0, F.col("circle_volume_eth") / F.col("volume_eth")).alias("circle_share"),
    )


def week_levels(weeks: list, pairs: list[tuple]) -> dict:
    """For each of ``weeks`` the level that fits the price changes between them best; None if nothing links it to the first.

    ``pairs`` are (earlier week, later week, number of resales, sum of their log price changes).
    """
    place = {week: k for k, week in enumerate(weeks)}
    normal, target = np.zeros((len(weeks), len(weeks))), np.zeros(len(weeks))
    for early, late, n, change in pairs:
        a, b = place[early], place[late]
        normal[[a, b], [a, b]] += n
        normal[[a, b], [b, a]] -= n
        target[a] -= change
        target[b] += change
    linked = np.arange(len(weeks)) == 0
    while (grown := linked | (normal[linked] != 0).any(0)).sum() > linked.sum():
        linked = grown
    rest = np.flatnonzero(linked)[1:]  # the first week has level 0
    levels = np.zeros(len(weeks))
    levels[rest] = np.linalg.solve(normal[np.ix_(rest, rest)], target[rest])
    return {week: float(levels[k]) if linked[k] else None for week, k in place.items()}


def market_price_index(db: Warehouse) -> DataFrame:
    """Weekly index of ETH prices from resales: each asset is compared only with itself.

    Only the sums per pair of weeks, whose number the calendar bounds, reach the driver.
    """
    price = F.col("total_price")
    sold = db.sales.filter(
        (F.col("payment_symbol") == "ETH") & F.col("asset_id").isNotNull() & (price > 0) & (price < float("inf")) & ~F.isnan(price)
    ).select("asset_id", "time", "id", F.log(price).alias("log_price"))
    resold = with_previous(sold, "asset_id", ["time", "id"], ["time", "log_price"]).filter("prev_time is not null")
    sums = (
        resold.groupBy(week_bucket("prev_time").alias("early"), week_bucket("time").alias("late"))
        .agg(F.count("*").alias("n"), F.sum(F.col("log_price") - F.col("prev_log_price")).alias("change"))
        .filter("early != late")
    )
    pairs = [(r.early, r.late, r.n, r.change) for r in sums.collect()]
    weeks = sorted({week for pair in pairs for week in pair[:2]})
    levels = week_levels(weeks, pairs) if pairs else {}
    rows = [
        (week, sum(n for a, b, n, _ in pairs if week in (a, b)), None if level is None else 100 * float(np.exp(level)))
        for week, level in levels.items()
    ]
    return db.sales.sparkSession.createDataFrame(rows, "bucket timestamp, pairs bigint, price_index double")


def asset_ownership_history(db: Warehouse) -> DataFrame:
    """Who owned each asset and when: one row per period in which its sales went to the same account.

    An asset may hold a large share of all sales: its rows are spread over tasks in
    the order of time, and periods are told across them.
    """
    sales = db.sales.filter("asset_id is not null").select("asset_id", "time", "id", F.col("winner_account").alias("owner_account"))
    periods = (
        with_runs(sales, "asset_id", ["time", "id"], "owner_account", "period")
        .groupBy("asset_id", "period")
        .agg(F.max("owner_account").alias("owner_account"), F.min("time").alias("owned_from"), F.count("*").alias("purchases"))
        .checkpoint()
    )
    following = periods.select("asset_id", (F.col("period") - 1).alias("period"), F.col("owned_from").alias("owned_to"))
    owners = db.accounts.select(F.col("id").alias("owner_account"), F.col("address").alias("owner_address"))
    return (
        periods.join(following, ["asset_id", "period"], "left")
        .join(owners, "owner_account", "left")
        .select("asset_id", F.col("period").cast("int").alias("period"), "owner_account", "owner_address", "owned_from", "owned_to", "purchases")
    )


def asset_trait_rarity(db: Warehouse) -> DataFrame:
    """Score of each asset by how rare its traits are in its collection, and its rank there; equal scores share a rank.

    A trait that c of a collection's N assets have is worth N / c.
    """
    assets = db.assets.filter("collection_id is not null").select(F.col("id").alias("asset_id"), "collection_id", "details")
    listed = F.from_json("details", "traits array<string>")["traits"]
    trait = F.from_json("trait", "trait_type string, value string")
    traits = (
        assets.filter(F.try_parse_json("details").isNotNull())
        .select("asset_id", "collection_id", F.explode(listed).alias("trait"))
        .select("asset_id", "collection_id", trait["trait_type"].alias("kind"), trait["value"].alias("value"))
        .dropna()
        .distinct()
    )
    sizes = assets.groupBy("collection_id").agg(F.count("*").alias("size"))
    worth = (
        traits.groupBy("collection_id", "kind", "value")
        .count()
        .join(sizes, "collection_id")
        .select("collection_id", "kind", "value", (F.col("size") / F.col("count")).alias("worth"))
    )
    scores = (
        traits.join(worth, ["collection_id", "kind", "value"])
        .groupBy("asset_id")
        .agg(F.count("*").cast("int").alias("trait_count"), F.round(F.sum("worth"), 6).alias("rarity_score"))
    )
    scored = assets.drop("details").join(scores, "asset_id", "left").fillna({"trait_count": 0, "rarity_score": 0.0})
    placed = global_row_number(
        scored, [F.col("collection_id"), F.col("rarity_score").desc(), F.col("asset_id")], "place", "bigint"
    ).checkpoint()
    # A score's rank follows from the first place it takes, in the whole order and in its collection.
    first = placed.groupBy("collection_id", "rarity_score").agg(F.min("place").alias("first"))
    start = first.groupBy("collection_id").agg(F.min("first").alias("start"))
    ranks = first.join(start, "collection_id").select("collection_id", "rarity_score", (F.col("first") - F.col("start") + 1).alias("rarity_rank"))
    return placed.join(ranks, ["collection_id", "rarity_score"]).select("asset_id", "collection_id", "trait_count", "rarity_score", "rarity_rank")


def buyer_cohort_retention(db: Warehouse) -> DataFrame:
    """How many of the accounts that first bought in one month bought again in later ones, and for how much."""
    month = F.date_trunc("month", "time")
    monthly = (
        db.sales.filter("winner_account is not null")
        .groupBy("winner_account", month.alias("month"))
        .agg(F.count("*").alias("purchases"), F.sum(_eth_price()).alias("volume_eth"))
    )
    # An account has one row per month here.
    cohort = F.min("month").over(Window.partitionBy("winner_account"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    grouped = (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", later.cast("int").alias("months_later"))
        .agg(F.count("*").alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("volume_eth").alias("volume_eth"))
    )
    # Everyone buys in the first month, and a cohort has one row per month.
    size = F.max("buyers").over(Window.partitionBy("cohort"))
    return grouped.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"), "purchases", "volume_eth"
    )
