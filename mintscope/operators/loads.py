"""Insert-if-absent loads of staged sale events into the warehouse.

Stored rows are never changed: the first write of a key wins.  A batch is
loaded in four steps, accounts, collections, assets and then sales, each
seeing the tables left by the one before.

Repeats inside a batch are settled by an order rule: later event time
first, then higher event id, then lower page id, then lower position.
With ``paged=True`` pages apply one after another in ascending page id
(earlier pages win a repeated key) without looping over pages: the page id
becomes the leading sort key, assets are settled by a fixed-point pass over
the few keys that several pages contend for, and a sale only sees assets
stored by its own or earlier pages.

Picking one row per key is a ``min_by`` aggregate, combined per partition
before the shuffle, so a hot address or asset does not gather in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintscope.functions.timebucket import utc_date
from mintscope.operators.keys import assign_surrogate_keys, check_new_keys
from mintscope.sources.warehouse import SALE_DATE, Warehouse

ROLES = ("seller", "winner", "from", "to", "owner")

def batch_order(paged: bool) -> list[Column]:
    """Ascending sort keys that put the winning occurrence of a key first."""
    keys = [F.col("page_id")] if paged else []
    keys += [
        -F.unix_micros("event_time"),
        -F.col("event_id"),
        F.col("page_id"),
        F.col("pos"),
    ]
    return keys


def stored_keys_of(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``stored`` that also occur in ``batch``.

    The semi join keeps the stored table on the probe side, so adaptive
    execution can broadcast the batch's few keys and the stored table is
    scanned, not shuffled, by every batch.
    """
    wanted = batch.select(*keys).filter(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    ).distinct()
    return stored.select(*keys).join(wanted, keys, "left_semi")


def _first(order: list[Column], *fields: str) -> Column:
    """The named fields of the row that comes first under ``order``."""
    return F.min_by(F.struct(*[F.col(f) for f in fields]), F.struct(*order))


# ---------------------------------------------------------------- accounts


def staged_accounts(staged: DataFrame) -> DataFrame:
    """Every account mention of the staged rows: one row per (row, role).

    Roles rank seller, winner, from, to and owner last among mentions of
    one address in one row.
    """
    mentions = F.array(
        *[
            F.struct(
                F.lit(rank).alias("role"),
                F.col(f"account_{role}_address").alias("address"),
                F.col(f"account_{role}_user_name").alias("user_name"),
                F.col(f"account_{role}_details").alias("details"),
            )
            for rank, role in enumerate(ROLES)
        ]
    )
    order_cols = ["page_id", "pos", "event_id", "event_time"]
    return (
        staged.select(*order_cols, F.inline(mentions))
        .filter(F.col("address").isNotNull())
    )


def new_accounts(staged: DataFrame, accounts: DataFrame, paged: bool = False) -> DataFrame:
    """Accounts named in the batch whose address is not stored yet, with new ids."""
    order = batch_order(paged) + [F.col("role")]
    first = (
        staged_accounts(staged)
        .groupBy("address")
        .agg(_first(order, "user_name", "details").alias("v"))
        .select("address", "v.user_name", "v.details")
    )
    first = first.join(stored_keys_of(accounts, first, ["address"]), "address", "left_anti")
    return assign_surrogate_keys(first, "address", "account").select(
        "id", "user_name", "address", "details"
    )


# ---------------------------------------------------------------- collections


def new_collections(staged: DataFrame, collections: DataFrame, paged: bool = False) -> DataFrame:
    """Collections named in the batch whose slug is not stored yet, with new ids."""
    first = (
        staged.filter(F.col("collection_slug").isNotNull())
        .groupBy(F.col("collection_slug").alias("slug"))
        .agg(
            _first(batch_order(paged), "collection_name", "collection_url", "collection_details").alias(
                "v"
            )
        )
        .select(
            "slug",
            F.col("v.collection_name").alias("name"),
            F.col("v.collection_url").alias("url"),
            F.col("v.collection_details").alias("details"),
        )
    )
    first = first.join(stored_keys_of(collections, first, ["slug"]), "slug", "left_anti")
    return assign_surrogate_keys(first, "slug", "collection").select(
        "id", "slug", "name", "url", "details"
    )


# ---------------------------------------------------------------- assets

ASSET_FIELDS = [
    "asset_id",
    "asset_name",
    "collection_id",
    "asset_description",
    "asset_contract_date",
    "asset_url",
    "asset_img_url",
    "owner_id",
    "asset_details",
]


def asset_candidates(staged: DataFrame, db: Warehouse) -> DataFrame:
    """Staged assets whose collection (by slug) and owner (by address) are stored
    and whose id and URL are both new."""
    slugs = staged.select(F.col("collection_slug").alias("slug")).distinct()
    owners = staged.select(F.col("account_owner_address").alias("address")).distinct()
    c = db.collections.join(slugs, "slug", "left_semi").select(
        F.col("slug").alias("collection_slug"), F.col("id").alias("collection_id")
    )
    o = db.accounts.join(owners, "address", "left_semi").select(
        F.col("address").alias("account_owner_address"), F.col("id").alias("owner_id")
    )
    named = db.assets.select(F.col("id").alias("asset_id"), F.col("url").alias("asset_url"))
    stored_ids = stored_keys_of(named, staged, ["asset_id"])
    stored_urls = stored_keys_of(named, staged, ["asset_url"])
    return (
        staged.join(c, "collection_slug")
        .join(o, "account_owner_address")
        .join(stored_ids, "asset_id", "left_anti")
        .join(stored_urls, "asset_url", "left_anti")
    )


def _settle_page_local(cands: DataFrame, paged: bool) -> DataFrame:
    """One asset per id, then one per non-NULL URL, inside each page (or the batch)."""
    order = batch_order(paged)
    group = ["page_id"] if paged else []
    fields = [f for f in ASSET_FIELDS if f != "asset_id"] + ["event_time", "event_id", "page_id", "pos"]
    per_id = (
        cands.groupBy(*group, "asset_id")
        .agg(_first(order, *fields).alias("v"))
        .select("asset_id", "v.*")
    )
    with_url = per_id.filter(F.col("asset_url").isNotNull())
    no_url = per_id.filter(F.col("asset_url").isNull())
    fields_url = [f for f in ASSET_FIELDS if f != "asset_url"] + ["event_time", "event_id", "page_id", "pos"]
    per_url = (
        with_url.groupBy(*group, "asset_url")
        .agg(_first(order, *fields_url).alias("v"))
        .select("asset_url", "v.*")
    )
    return per_url.unionByName(no_url)


def _same_assets(a: DataFrame, b: DataFrame) -> bool:
    """Whether two settled sets hold the same (page, asset) pairs."""
    keys = ["page_id", "asset_id"]
    left = a.select(*keys, F.lit(True).alias("_a"))
    right = b.select(*keys, F.lit(True).alias("_b"))
    return left.join(right, keys, "full_outer").filter(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def settle_assets(cands: DataFrame, paged: bool) -> DataFrame:
    """Winning new assets of a batch; with ``paged`` exactly as if pages ran in order.

    Paged mode iterates to a fixed point: an asset of page p is blocked by
    an asset accepted on an earlier page with the same id or URL.  After
    round r the first r pages are final, and the result stops changing in
    as many rounds as the longest chain of pages contending for a key.
    """
    if not paged:
        return _settle_page_local(cands, paged)
    cands = cands.checkpoint(eager=True)
    accepted = _settle_page_local(cands, paged).checkpoint(eager=True)
    while True:
        by_id = accepted.groupBy("asset_id").agg(F.min("page_id").alias("_id_page"))
        by_url = (
            accepted.filter(F.col("asset_url").isNotNull())
            .groupBy("asset_url")
            .agg(F.min("page_id").alias("_url_page"))
        )
        open_cands = (
            cands.join(by_id, "asset_id", "left")
            .join(by_url, "asset_url", "left")
            .filter(
                F.coalesce(F.col("_id_page") >= F.col("page_id"), F.lit(True))
                & F.coalesce(F.col("_url_page") >= F.col("page_id"), F.lit(True))
            )
            .drop("_id_page", "_url_page")
        )
        nxt = _settle_page_local(open_cands, paged).checkpoint(eager=True)
        if _same_assets(accepted, nxt):
            return nxt
        accepted = nxt


def new_assets(staged: DataFrame, db: Warehouse, paged: bool = False) -> DataFrame:
    """New asset rows of the batch, plus the page that stored each (``added_page``)."""
    settled = settle_assets(asset_candidates(staged, db), paged)
    return settled.select(
        F.col("asset_id").alias("id"),
        F.col("asset_name").alias("name"),
        "collection_id",
        F.col("asset_description").alias("description"),
        F.col("asset_contract_date").alias("contract_date"),
        F.col("asset_url").alias("url"),
        F.col("asset_img_url").alias("img_url"),
        "owner_id",
        F.col("asset_details").alias("details"),
        F.col("page_id").alias("added_page"),
    )


# ---------------------------------------------------------------- sales

SALE_COLUMNS = [
    "id",
    "time",
    "asset_id",
    "collection_id",
    "auction_type",
    "contract_address",
    "quantity",
    "payment_symbol",
    "total_price",
    "seller_account",
    "from_account",
    "to_account",
    "winner_account",
]


def sale_days(staged: DataFrame) -> list:
    """The UTC days of the staged events."""
    return [row[0] for row in staged.select(utc_date("event_time")).distinct().collect()]


def new_sales(
    staged: DataFrame,
    db: Warehouse,
    added_assets: DataFrame | None = None,
    paged: bool = False,
    stored_days: list | None = None,
) -> DataFrame:
    """New sale rows of the batch, ids resolved through the stored tables.

    A sale needs a stored asset and takes that asset's collection.  With
    ``paged``, assets added by this batch count only from their own page
    on (``added_assets`` carries ``added_page``).  Each role resolves by
    exact address.  Keys ``(id, time)`` already stored are skipped; the
    stored sales are compared only for ``stored_days``, the days of the batch.
    """
    asset_ids = staged.select(F.col("asset_id").alias("id")).distinct()
    stored_assets = db.assets.join(asset_ids, "id", "left_semi")
    if added_assets is not None:
        # The stored table may already hold this batch's assets; they count
        # from their own page only.
        stored_assets = stored_assets.join(added_assets.select("id"), "id", "left_anti")
    known = stored_assets.select(
        F.col("id").alias("asset_id"),
        F.col("collection_id").alias("stored_collection_id"),
        F.lit(None).cast("bigint").alias("added_page"),
    )
    if added_assets is not None:
        known = known.unionByName(
            added_assets.select(
                F.col("id").alias("asset_id"),
                F.col("collection_id").alias("stored_collection_id"),
                F.col("added_page").cast("bigint").alias("added_page"),
            )
        )
    rows = staged.join(known, "asset_id")
    if paged:
        rows = rows.filter(F.col("added_page").isNull() | (F.col("added_page") <= F.col("page_id")))
    addresses = staged_accounts(staged).select("address").distinct()
    needed = db.accounts.join(addresses, "address", "left_semi").select("id", "address")
    for role, column in (
        ("seller", "seller_account"),
        ("from", "from_account"),
        ("to", "to_account"),
        ("winner", "winner_account"),
    ):
        rows = rows.join(
            needed.select(F.col("address").alias(f"account_{role}_address"), F.col("id").alias(column)),
            f"account_{role}_address",
            "left",
        )
    order = batch_order(paged)
    fields = [
        "asset_id",
        "stored_collection_id",
        "auction_type",
        "contract_address",
        "quantity",
        "payment_symbol",
        "total_price",
        "seller_account",
        "from_account",
        "to_account",
        "winner_account",
    ]
    first = (
        rows.groupBy(F.col("event_id").alias("id"), F.col("event_time").alias("time"))
        .agg(_first(order, *fields).alias("v"))
        .select("id", "time", "v.*")
        .withColumnRenamed("stored_collection_id", "collection_id")
    )
    stored = db.sales
    if stored_days is not None:
        day = F.col(SALE_DATE) if SALE_DATE in stored.columns else utc_date("time")
        stored = stored.filter(day.isin(*stored_days))
    known_keys = stored_keys_of(stored, first, ["id", "time"])
    return first.join(known_keys, ["id", "time"], "left_anti").select(*SALE_COLUMNS)


# ---------------------------------------------------------------- natural keys


def assets_by_natural_key(assets: DataFrame, collections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assets with collection slug and owner address in place of ids."""
    c = collections.select(F.col("id").alias("collection_id"), F.col("slug").alias("collection_slug"))
    o = accounts.select(F.col("id").alias("owner_id"), F.col("address").alias("owner_address"))
    return (
        assets.join(c, "collection_id", "left")
        .join(o, "owner_id", "left")
        .select(
            "id",
            "name",
            "collection_slug",
            "description",
            "contract_date",
            "url",
            "img_url",
            "owner_address",
            "details",
        )
    )


NATURAL_SALE_COLUMNS = [
    "id",
    "time",
    "asset_id",
    "collection_slug",
    "auction_type",
    "contract_address",
    "quantity",
    "payment_symbol",
    "total_price",
    "seller_address",
    "from_address",
    "to_address",
    "winner_address",
]


def _packed(text: Column) -> Column:
    """An address such as ``0x3f…`` as bytes, half its length; any other text as it is."""
    code = F.unhex(F.substr(text, F.lit(3)))
    fits = F.coalesce(_hex_address(code) == text, F.lit(False))
    return F.struct(F.when(fits, code).alias("code"), F.when(~fits, text).alias("text"))


def _hex_address(code: Column) -> Column:
    return F.concat(F.lit("0x"), F.lower(F.hex(code)))


def _unpacked(packed: Column) -> Column:
    """The text given to :func:`_packed`."""
    return F.coalesce(packed["text"], _hex_address(packed["code"]))


def sales_by_natural_key(sales: DataFrame, collections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales with collection slug and account addresses in place of ids.

    Only a sale's key travels to the accounts it names, once for each
    account, and brings their addresses back.  So whole sales are shuffled
    once, not once for each role, and a small batch never shuffles a whole
    dimension table.
    """
    roles = ("seller", "from", "to", "winner")
    ids = F.array(*[F.col(f"{role}_account") for role in roles])
    # Sales with equal keys share their addresses, which are told apart by account.
    keyed = sales.withColumns(
        {"_sale": F.xxhash64("id", "time"), "contract_address": _packed(F.col("contract_address"))}
    )
    named = keyed.select("_sale", F.explode(F.array_distinct(F.array_compact(ids))).alias("id"))
    people = accounts.select("id", _packed(F.col("address")).alias("address"))
    # Dealt out before they are grouped, since half-made groups are larger than the rows.
    found = (
        named.join(people, "id")
        .repartition("_sale")
        .groupBy("_sale")
        .agg(F.map_from_entries(F.collect_set(F.struct("id", "address"))).alias("_addresses"))
    )
    slugs = collections.select(F.col("id").alias("collection_id"), F.col("slug").alias("collection_slug"))
    out = keyed.join(found, "_sale", "left").join(slugs, "collection_id", "left")
    addresses = {f"{role}_address": _unpacked(F.col("_addresses")[F.col(f"{role}_account")]) for role in roles}
    return out.withColumns(
        addresses | {"contract_address": _unpacked(F.col("contract_address"))}
    ).select(*NATURAL_SALE_COLUMNS)


def check_accounts(new_rows: DataFrame, accounts: DataFrame) -> None:
    """Fail on an id collision among new accounts."""
    check_new_keys(new_rows, accounts)


def check_collections(new_rows: DataFrame, collections: DataFrame) -> None:
    """Fail on an id collision among new collections."""
    check_new_keys(new_rows, collections)
