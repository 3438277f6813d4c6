"""Declared schemas of the warehouse tables and of the raw feed.

The warehouse schema is fixed; only the ``details`` columns carry free-form
JSON, kept as text so that unknown fields survive.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)

COLLECTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("details", T.StringType()),
    ]
)

ASSETS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("collection_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("contract_date", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("details", T.StringType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("collection_id", T.LongType()),
        T.StructField("auction_type", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("quantity", T.DecimalType(38, 0)),
        T.StructField("payment_symbol", T.StringType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("seller_account", T.LongType()),
        T.StructField("from_account", T.LongType()),
        T.StructField("to_account", T.LongType()),
        T.StructField("winner_account", T.LongType()),
    ]
)

EVENT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "nft_accounts": ACCOUNTS,
    "nft_collections": COLLECTIONS,
    "nft_assets": ASSETS,
    "nft_sales": SALES,
    "event_pages": EVENT_PAGES,
}

# Values allowed in the auction type column.
AUCTION_TYPES = ("dutch", "english", "min_price")

# A page body: every event is kept as raw JSON text so that its details
# survive unchanged and each field can be validated before it is typed.
PAGE_BODY = T.StructType([T.StructField("asset_events", T.ArrayType(T.StringType()))])

# One event.  Leaves are read as text (a JSON number arrives as its digits)
# and the nested objects as raw JSON text; both are typed after validation.
EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("auction_type", T.StringType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("total_price", T.StringType()),
        T.StructField(
            "payment_token",
            T.StructType(
                [
                    T.StructField("symbol", T.StringType()),
                    T.StructField("decimals", T.StringType()),
                ]
            ),
        ),
        T.StructField("seller", T.StringType()),
        T.StructField("winner_account", T.StringType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("to_account", T.StringType()),
        T.StructField("asset", T.StringType()),
    ]
)

ASSET = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField(
            "asset_contract",
            T.StructType([T.StructField("created_date", T.StringType())]),
        ),
        T.StructField("collection", T.StringType()),
        T.StructField("owner", T.StringType()),
    ]
)

COLLECTION_REF = T.StructType(
    [
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ACCOUNT_REF = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("username", T.StringType())])),
    ]
)
