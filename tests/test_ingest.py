"""Loads and whole-batch ingest against a row-by-row statement of the rules."""

import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mintscope import jobs, schemas
from mintscope.operators import loads
from mintscope.operators.ingest import WarehouseStore, ingest_pages, load_batch
from mintscope.sources import event_pages as feed
from tests import feed_model


def _model_store(spark, tables):
    db = jobs._db(spark, tables)
    accounts = {r.address: r.user_name for r in db.accounts.collect()}
    collections = {r.slug: r.name for r in db.collections.filter(F.col("slug").isNotNull()).collect()}
    slug_of = {r.id: r.slug for r in db.collections.collect()}
    assets = {r.id: (r.url, slug_of.get(r.collection_id)) for r in db.assets.collect()}
    sales = {(r.id, r.time) for r in db.sales.select("id", "time").collect()}
    return feed_model.Store(accounts, collections, assets, sales)


def _raw_pages(spark, tables):
    pages = feed.read_event_pages(spark, f"{tables}/event_pages.parquet")
    return [(r.page_id, r.http_status, r.body) for r in pages.orderBy("page_id").collect()]


def _tables(store):
    db = store.read()
    natural = loads.sales_by_natural_key(db.sales, db.collections, db.accounts).drop("details")
    return sorted(map(str, natural.collect())), sorted(map(str, db.assets.drop("details", "collection_id", "owner_id").collect()))


def _check_tables(store, model):
    db = store.read()
    got_accounts = {r.address: r.user_name for r in db.accounts.collect()}
    assert got_accounts == model.accounts
    got_collections = {r.slug: r.name for r in db.collections.filter(F.col("slug").isNotNull()).collect()}
    assert got_collections == model.collections
    natural = loads.assets_by_natural_key(db.assets, db.collections, db.accounts)
    got_assets = {r.id: (r.url, r.collection_slug) for r in natural.collect()}
    assert got_assets == model.assets
    keys = db.sales.select("id", "time").collect()
    assert len(keys) == len(set(keys)) and {(r.id, r.time) for r in keys} == model.sales


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_page_by_page_model(spark, data_dir, scratch, scale):
    tables = f"{data_dir}/{scale}"
    model = _model_store(spark, tables)
    staged = feed_model.stage(_raw_pages(spark, tables))
    for page in sorted({r["page_id"] for r in staged}):
        model.load([r for r in staged if r["page_id"] == page])

    store = WarehouseStore(spark, f"{scratch}/warehouse", base=tables)
    appended = ingest_pages(store, feed.read_event_pages(spark, f"{tables}/event_pages.parquet"))
    db = store.read()
    natural = loads.sales_by_natural_key(appended, db.collections, db.accounts).collect()
    got = {(r.id, r.time): (r.asset_id, r.collection_slug, r.seller_address, r.total_price) for r in natural}
    assert got == model.appended
    _check_tables(store, model)

    again = ingest_pages(store, feed.read_event_pages(spark, f"{tables}/event_pages.parquet"))
    assert again.count() == 0
    _check_tables(store, model)
    assert store.spark.read.parquet(store.path("quarantine")).count() == len(
        {p for p, s, b in _raw_pages(spark, tables) if feed_model.page_reason(s, b)}
    )


def test_one_batch_loads_match_model(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    model = _model_store(spark, tables)
    model.load(feed_model.stage(_raw_pages(spark, tables)))
    store = WarehouseStore(spark, f"{scratch}/warehouse", base=tables)
    staged = feed.stage_sale_events(feed.read_event_pages(spark, f"{tables}/event_pages.parquet"))
    appended = load_batch(store, staged, paged=False)
    assert appended.count() == len(model.appended)
    _check_tables(store, model)


def test_load_jobs_keep_stored_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    db = jobs._db(spark, tables)
    after = jobs.load_new_accounts(spark, tables)
    stored = db.accounts.collect()
    assert set(stored) <= set(after.collect())
    assert after.count() == after.select("address").distinct().count()
    assert after.count() == after.select("id").distinct().count()
    sales = jobs.load_new_sales(spark, tables)
    assert sales.columns == loads.NATURAL_SALE_COLUMNS
    assert sales.count() == sales.select("id", "time").distinct().count()


def _pages_df(spark, rows):
    return spark.createDataFrame(
        [(p, None, None, 200, b) for p, b in rows],
        "page_id bigint, fetched_at timestamp, request_cursor string, http_status int, body string",
    )


def test_edge_cases(spark, scratch):
    import json

    # Accounts, assets and sales below are made up for the test.
    def account(addr, name=None):
        return None if addr is None else {"address": addr, "user": None if name is None else {"username": name}}

    def event(i, t, asset_id, url, slug="s1", owner="0xo", seller="0xa", winner="0xb", price="1"):
        return {
            "id": i, "event_type": "successful", "created_date": t, "auction_type": None,
            "quantity": "1", "total_price": price, "payment_token": {"symbol": "ETH", "decimals": 18},
            "seller": account(seller, "first"), "winner_account": account(winner), "from_account": None,
            "to_account": None,
            "asset": {"id": asset_id, "name": "n", "description": None, "permalink": url, "image_url": None,
                      "asset_contract": {"created_date": "2021-01-01T00:00:00"},
                      "collection": {"slug": slug, "name": "c"}, "owner": account(owner)},
        }

    pages = [
        (1, json.dumps({"asset_events": [
            event(10, "2021-10-02T00:00:00", 100, "u1"),
            event(11, "2021-10-02T00:00:00", 101, "u2", owner=None),  # no owner: asset and sale dropped
            {"id": 12, "event_type": "successful", "created_date": "2021-10-02T00:00:00", "asset": None,
             "asset_bundle": {}},
        ]})),
        (2, json.dumps({"asset_events": [
            event(10, "2021-10-02T00:00:00", 100, "u1"),  # replayed sale
            event(10, "2021-10-03T00:00:00", 100, "u1"),  # same id, another time: a new sale
            event(13, "2021-10-03T00:00:00", 102, "u1"),  # new id reusing a stored URL: dropped
            event(14, "2021-10-03T00:00:00", 100, "u1", slug="s2"),  # stored asset under another slug
        ]})),
    ]
    empty = spark.createDataFrame([], "id bigint")
    root = f"{scratch}/warehouse"
    from mintscope import schemas

    for name in ("nft_accounts", "nft_collections", "nft_assets", "nft_sales"):
        spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}")
    assert empty.count() == 0
    store = WarehouseStore(spark, root)
    appended = ingest_pages(store, _pages_df(spark, pages))
    db = store.read()
    rows = loads.sales_by_natural_key(appended, db.collections, db.accounts).orderBy("id", "time").collect()
    assert [(r.id, str(r.time), r.asset_id, r.collection_slug) for r in rows] == [
        (10, "2021-10-02 00:00:00", 100, "s1"),
        (10, "2021-10-03 00:00:00", 100, "s1"),
        (14, "2021-10-03 00:00:00", 100, "s1"),
    ]
    assert sorted(r.id for r in db.assets.collect()) == [100]
    assert sorted(r.slug for r in db.collections.collect()) == ["s1", "s2"]
    assert sorted(r.address for r in db.accounts.collect()) == ["0xa", "0xb", "0xo"]
    assert ingest_pages(store, _pages_df(spark, [(3, json.dumps({"asset_events": []}))])).count() == 0


def test_replay_after_an_interrupted_run(spark, data_dir, scratch, monkeypatch):
    """A run that ends between storing assets and sales leaves nothing that a replay can't finish."""
    tables = f"{data_dir}/odd"
    pages = feed.read_event_pages(spark, f"{tables}/event_pages.parquet")
    clean = WarehouseStore(spark, f"{scratch}/clean", base=tables)
    ingest_pages(clean, pages)

    store = WarehouseStore(spark, f"{scratch}/broken", base=tables)
    with monkeypatch.context() as patched:
        patched.setattr(loads, "new_sales", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest_pages(store, pages)
    assert store.added("nft_assets").count() == clean.added("nft_assets").count() > 0
    assert store.added("nft_sales").count() == 0
    ingest_pages(store, pages)
    assert _tables(store) == _tables(clean)


def _named_sales(spark):
    """Sales, collections and accounts made up for the test, with addresses of every form."""
    accounts = ["0x" + "0f" * 20, "0x" + "AB" * 20, "0xabc", "0x", "", "somebody", "0xzz", "0xab\n"]
    people = spark.createDataFrame([(i, None, a, None) for i, a in enumerate(accounts)], schemas.TABLE_SCHEMAS["nft_accounts"])
    kinds = spark.createDataFrame([(1, "s1", None, None, None)], schemas.TABLE_SCHEMAS["nft_collections"])
    at = datetime(2021, 5, 1)
    named = [(0, 0, 1, 1), (2, 3, 4, 5), (6, None, 7, 99), (None,) * 4]
    rows = [
        (key, at, 7, kind, None, contract, Decimal(1), "ETH", 1.0, *who)
        for who in named
        # Three sales share a key, and two of them are copies.
        for key, kind, contract in ((1, 1, accounts[0]), (1, 1, accounts[0]), (2, None, accounts[1]), (3, 2, None))
    ]
    sales = spark.createDataFrame(rows, schemas.TABLE_SCHEMAS["nft_sales"])
    return sales, kinds, people, accounts


def test_natural_keys_keep_every_row_and_address(spark):
    sales, kinds, people, accounts = _named_sales(spark)
    address = dict(enumerate(accounts)).get
    want = [
        (r.id, {1: "s1"}.get(r.collection_id), r.contract_address, address(r.seller_account),
         address(r.from_account), address(r.to_account), address(r.winner_account))
        for r in sales.collect()
    ]
    got = loads.sales_by_natural_key(sales, kinds, people).select(
        "id", "collection_slug", "contract_address", "seller_address", "from_address", "to_address", "winner_address"
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_whole_sales_are_not_shuffled_for_each_role(spark, capsys):
    """One shuffle brings sales to their addresses, and one to their collections if those are many."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales, kinds, people, _ = _named_sales(spark)
        loads.sales_by_natural_key(sales, kinds, people).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("total_price" in columns for columns in shuffled) == 2
