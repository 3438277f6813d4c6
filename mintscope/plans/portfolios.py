"""What accounts earned by reselling, and what they hold now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintscope.functions.ordered import last_value
from mintscope.operators.medians import exact_medians
from mintscope.operators.sequence import with_previous
from mintscope.plans.common import DEFAULT_AS_OF, priced_in_eth, recent
from mintscope.sources.warehouse import Warehouse


def account_resale_profit(db: Warehouse) -> DataFrame:
    """Realised ETH profit of every account that resold assets it had bought.

    A resale is a sale whose seller's last trade of the asset before it was its purchase, so a purchase
    counts for one resale at most.  Sales to oneself and sales without a price in ETH are left out.
    """
    trades = priced_in_eth(db.sales).filter("asset_id is not null and seller_account <> winner_account")
    sides = F.explode(F.array(
        F.struct(F.col("seller_account").alias("account"), F.lit(True).alias("sold")),
        F.struct(F.col("winner_account").alias("account"), F.lit(False).alias("sold")),
    ))
    moves = trades.select("id", "time", "asset_id", "total_price", sides.alias("side")).select(
        F.struct("side.account", "asset_id").alias("holding"), "time", "id", "side.sold", "total_price"
    )
    resales = with_previous(moves, "holding", ["time", "id"], ["sold", "total_price"]).filter("sold and not prev_sold")
    earned = resales.groupBy(F.col("holding.account").alias("account_id"), F.col("holding.asset_id").alias("asset_id")).agg(
        F.count("*").alias("resales"),
        F.sum("prev_total_price").alias("cost_eth"),
        F.sum("total_price").alias("revenue_eth"),
        F.count_if(F.col("total_price") > F.col("prev_total_price")).alias("profitable_resales"),
    )
    totals = earned.groupBy("account_id").agg(
        F.count("*").alias("assets"), *(F.sum(name).alias(name) for name in ("resales", "cost_eth", "revenue_eth", "profitable_resales"))
    )
    addresses = db.accounts.select(F.col("id").alias("account_id"), "address")
    return totals.join(addresses, "account_id", "left").select(
        "account_id", "address", "resales", "assets", "cost_eth", "revenue_eth",
        F.round(F.col("revenue_eth") - F.col("cost_eth"), 6).alias("profit_eth"), "profitable_resales",
    )


def account_portfolios(db: Warehouse, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each account holds, what it paid for it in ETH, and what it would fetch.

    An asset belongs to the buyer of its last sale, or to its stored owner if it was never sold.  It is
    valued at the median ETH price of its collection over the 30 days before ``as_of`` and since.
    """
    last = F.struct("winner_account", "payment_symbol", "total_price")
    sold = db.sales.filter("asset_id is not null").groupBy("asset_id").agg(last_value(last, "time", "id").alias("last"))
    prices = priced_in_eth(recent(db.sales, as_of, "30 days")).groupBy("collection_id", F.col("total_price").alias("value")).agg(F.count("*").alias("n"))
    values = exact_medians(prices, ["collection_id"], "value").select("collection_id", "value")
    paid = F.when((F.col("last.payment_symbol") == "ETH") & (F.abs("last.total_price") < F.lit(float("inf"))), F.col("last.total_price"))
    held = (
        db.assets.select(F.col("id").alias("asset_id"), "collection_id", "owner_id")
        .join(sold, "asset_id", "left")
        .join(values, "collection_id", "left")
        .select(F.when(F.col("last").isNull(), F.col("owner_id")).otherwise(F.col("last.winner_account")).alias("account_id"), paid.alias("cost"), "value")
    )
    totals = held.groupBy("account_id").agg(
        F.count("*").alias("assets"),
        F.sum("cost").alias("cost_eth"),
        F.sum("value").alias("value_eth"),
        F.round(F.sum(F.col("value") - F.col("cost")), 6).alias("gain_eth"),
    )
    return totals.join(db.accounts.select(F.col("id").alias("account_id"), "address"), "account_id").select(
        "account_id", "address", "assets", "cost_eth", "value_eth", "gain_eth"
    )
