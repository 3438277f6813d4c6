"""A market small enough to work out every answer by hand.

Two collections: Cats (assets 10 and 11) and Dogs (asset 20).  Sales, in ETH unless said:

    id  time              asset  price        seller -> winner
    1   2021-10-06 00:05  10     1.0          1 -> 2
    2   2021-10-06 00:20  10     3.0          2 -> 1
    3   2021-10-06 13:00  11     2.0          1 -> 3
    4   2021-12-20 10:00  20     5.0          3 -> 2
    5   2021-12-20 10:10  20     4.0          2 -> 3
    6   2021-12-21 09:00  10     2.5          1 -> 3
    7   2021-12-28 08:00  20     6.0          3 -> 1
    8   2021-12-28 08:14  20     900.0 USDC   1 -> 2
"""

from datetime import datetime

from mintscope import schemas
from mintscope.sources.warehouse import Warehouse


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)


def small_market(spark) -> Warehouse:
    def sale(i, time, asset, price, seller, winner, symbol="ETH"):
        return {
            "id": i, "time": datetime.fromisoformat(f"2021-{time}+00:00"), "asset_id": asset, "collection_id": asset // 10,
            "payment_symbol": symbol, "total_price": price, "seller_account": seller, "from_account": seller,
            "winner_account": winner, "to_account": winner,
        }

    sales = [
        sale(1, "10-06 00:05", 10, 1.0, 1, 2),
        sale(2, "10-06 00:20", 10, 3.0, 2, 1),
        sale(3, "10-06 13:00", 11, 2.0, 1, 3),
        sale(4, "12-20 10:00", 20, 5.0, 3, 2),
        sale(5, "12-20 10:10", 20, 4.0, 2, 3),
        sale(6, "12-21 09:00", 10, 2.5, 1, 3),
        sale(7, "12-28 08:00", 20, 6.0, 3, 1),
        sale(8, "12-28 08:14", 20, 900.0, 1, 2, "USDC"),
    ]
    tables = schemas.TABLE_SCHEMAS
    return Warehouse(
        _rows(spark, tables["nft_sales"], sales),
        _rows(spark, tables["nft_assets"], [
            {"id": i, "name": name, "collection_id": i // 10, "url": f"u{i}", "details": f'{{"image_url": "i{i}"}}'}
            for i, name in ((10, "Cat #0"), (11, "Cat #1"), (20, "Dog #0"))
        ]),
        _rows(spark, tables["nft_collections"], [{"id": 1, "slug": "cats", "name": "Cats"}, {"id": 2, "slug": "dogs", "name": "Dogs"}]),
        _rows(spark, tables["nft_accounts"], [{"id": i, "address": f"0x{i}"} for i in (1, 2, 3)]),
    )
