"""Validation of the warehouse tables against their keys and references.

Each rule yields one row ``(table_name, rule, violations)``; zero counts
are reported too.  Every table is read once: each row gives its own keys
and the keys it refers to, all are counted in one grouping, and a key that
is referred to but has no row of its own dangles.  Counts are combined
before the shuffle, so keys in wide use cost no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope.schemas import AUCTION_TYPES
from mintscope.sources.warehouse import Warehouse

#: Columns whose values are counted per table, with the rules that hold for them.
KEYS = {
    "nft_accounts": {"id": ("not_null", "unique"), "address": ("not_null", "unique")},
    "nft_collections": {"id": ("not_null", "unique"), "slug": ("unique",)},
    "nft_assets": {"id": ("not_null", "unique"), "url": ("unique",)},
    "nft_sales": {"time": ("not_null",), "id_time": ("unique",), "auction_type": ("enum",)},
}

#: Referring columns: the rule's name and the table whose id they hold.
REFERENCES = {
    "nft_assets": {"collection_id": ("collection_fk", "nft_collections"), "owner_id": ("owner_fk", "nft_accounts")},
    "nft_sales": {
        "asset_id": ("asset_fk", "nft_assets"),
        "collection_id": ("collection_fk", "nft_collections"),
        "seller_account": ("seller_fk", "nft_accounts"),
        "from_account": ("from_fk", "nft_accounts"),
        "to_account": ("to_fk", "nft_accounts"),
        "winner_account": ("winner_fk", "nft_accounts"),
    },
}


def _value(table: str, column: str) -> Column:
    if column == "id_time":
        return F.concat(F.col("id").cast("string"), F.lit(" "), F.unix_micros("time").cast("string"))
    if (table, column) == ("nft_sales", "time"):
        return F.when(F.col("time").isNotNull(), F.lit("set"))  # only its nulls matter
    return F.col(column).cast("string")


def _keys_of(df: DataFrame, table: str) -> DataFrame:
    """``(key_table, key_column, value, user)`` for all keys in a table's rows; ``user`` names the rule of a reference."""
    own = [(table, column, _value(table, column), None) for column in KEYS[table]]
    used = [(target, "id", _value(table, column), f"{table}.{rule}") for column, (rule, target) in REFERENCES.get(table, {}).items()]
    entries = [
        F.struct(F.lit(at).alias("key_table"), F.lit(name).alias("key_column"), value.alias("value"), F.lit(user).cast("string").alias("user"))
        for at, name, value, user in own + used
    ]
    return df.select(F.inline(F.array(*entries)))


def check_constraints(db: Warehouse) -> DataFrame:
    """Violation counts of the 21 warehouse rules."""
    keys = reduce(DataFrame.unionByName, [_keys_of(db.table(table), table) for table in KEYS])
    users = [(table, rule, target) for table, rules in REFERENCES.items() for rule, target in rules.values()]
    groups = keys.groupBy("key_table", "key_column", "value").agg(
        F.count_if(F.col("user").isNull()).alias("rows"),
        *(F.count_if(F.col("user") == f"{table}.{rule}").alias(f"{table}_{rule}") for table, rule, _ in users),
    )
    given, rows = F.col("value").isNotNull(), F.col("rows")
    broken = {
        "not_null": ~given,
        "unique": given & (rows > 1),
        "enum": given & ~F.col("value").isin(*AUCTION_TYPES),
    }
    sums = [
        (table, f"{column}_{kind}", F.sum(F.when((F.col("key_table") == table) & (F.col("key_column") == column) & broken[kind], rows)))
        for table, columns in KEYS.items()
        for column, kinds in columns.items()
        for kind in kinds
    ] + [
        (table, rule, F.sum(F.when((F.col("key_table") == target) & (F.col("key_column") == "id") & given & (rows == 0), F.col(f"{table}_{rule}"))))
        for table, rule, target in users
    ]
    found = F.array(
        *(
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.coalesce(count, F.lit(0)).cast("bigint").alias("violations"))
            for table, rule, count in sums
        )
    )
    return groups.agg(found.alias("found")).select(F.inline("found"))


class ConstraintViolation(RuntimeError):
    """The warehouse breaks at least one rule; nothing was written."""


CONSTRAINT_CHECK_SQL = """
WITH
acc_id AS (SELECT id, count(*) n FROM nft_accounts WHERE id IS NOT NULL GROUP BY id),
acc_addr AS (SELECT address, count(*) n FROM nft_accounts WHERE address IS NOT NULL GROUP BY address),
col_id AS (SELECT id, count(*) n FROM nft_collections WHERE id IS NOT NULL GROUP BY id),
col_slug AS (SELECT slug, count(*) n FROM nft_collections WHERE slug IS NOT NULL GROUP BY slug),
ast_id AS (SELECT id, count(*) n FROM nft_assets WHERE id IS NOT NULL GROUP BY id),
ast_url AS (SELECT url, count(*) n FROM nft_assets WHERE url IS NOT NULL GROUP BY url),
sal_key AS (SELECT id, time, count(*) n FROM nft_sales WHERE id IS NOT NULL AND time IS NOT NULL GROUP BY id, time)
SELECT * FROM (VALUES
 ('nft_accounts', 'id_not_null', (SELECT count(*) FROM nft_accounts WHERE id IS NULL)),
 ('nft_accounts', 'id_unique', (SELECT coalesce(sum(n), 0) FROM acc_id WHERE n > 1)),
 ('nft_accounts', 'address_not_null', (SELECT count(*) FROM nft_accounts WHERE address IS NULL)),
 ('nft_accounts', 'address_unique', (SELECT coalesce(sum(n), 0) FROM acc_addr WHERE n > 1)),
 ('nft_collections', 'id_not_null', (SELECT count(*) FROM nft_collections WHERE id IS NULL)),
 ('nft_collections', 'id_unique', (SELECT coalesce(sum(n), 0) FROM col_id WHERE n > 1)),
 ('nft_collections', 'slug_unique', (SELECT coalesce(sum(n), 0) FROM col_slug WHERE n > 1)),
 ('nft_assets', 'id_not_null', (SELECT count(*) FROM nft_assets WHERE id IS NULL)),
 ('nft_assets', 'id_unique', (SELECT coalesce(sum(n), 0) FROM ast_id WHERE n > 1)),
 ('nft_assets', 'url_unique', (SELECT coalesce(sum(n), 0) FROM ast_url WHERE n > 1)),
 ('nft_assets', 'collection_fk', (SELECT count(*) FROM nft_assets a WHERE collection_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_collections c WHERE c.id = a.collection_id))),
 ('nft_assets', 'owner_fk', (SELECT count(*) FROM nft_assets a WHERE owner_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_accounts c WHERE c.id = a.owner_id))),
 ('nft_sales', 'time_not_null', (SELECT count(*) FROM nft_sales WHERE time IS NULL)),
 ('nft_sales', 'id_time_unique', (SELECT coalesce(sum(n), 0) FROM sal_key WHERE n > 1)),
 ('nft_sales', 'auction_type_enum', (SELECT count(*) FROM nft_sales WHERE auction_type IS NOT NULL
     AND auction_type NOT IN ('dutch', 'english', 'min_price'))),
 ('nft_sales', 'asset_fk', (SELECT count(*) FROM nft_sales s WHERE asset_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_assets c WHERE c.id = s.asset_id))),
 ('nft_sales', 'collection_fk', (SELECT count(*) FROM nft_sales s WHERE collection_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_collections c WHERE c.id = s.collection_id))),
 ('nft_sales', 'seller_fk', (SELECT count(*) FROM nft_sales s WHERE seller_account IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_accounts c WHERE c.id = s.seller_account))),
 ('nft_sales', 'from_fk', (SELECT count(*) FROM nft_sales s WHERE from_account IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_accounts c WHERE c.id = s.from_account))),
 ('nft_sales', 'to_fk', (SELECT count(*) FROM nft_sales s WHERE to_account IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_accounts c WHERE c.id = s.to_account))),
 ('nft_sales', 'winner_fk', (SELECT count(*) FROM nft_sales s WHERE winner_account IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM nft_accounts c WHERE c.id = s.winner_account)))
) AS t(table_name, rule, violations)
"""
