"""Feed validation, staging and progress against plain-Python statements of the rules."""

import json

import pytest
from pyspark.sql import functions as F

from mintscope.sources import event_pages as feed
from tests import feed_model


def _pages(spark, data_dir, scale):
    return feed.read_event_pages(spark, f"{data_dir}/{scale}/event_pages.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_model(spark, data_dir, scale):
    pages = _pages(spark, data_dir, scale)
    want = {
        r.page_id: feed_model.page_reason(r.http_status, r.body)
        for r in pages.select("page_id", "http_status", "body").collect()
    }
    got = {r.page_id: r.reason for r in feed.validate_pages(pages).collect()}
    assert got == {k: v for k, v in want.items() if v is not None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staging_matches_model(spark, data_dir, scale):
    pages = _pages(spark, data_dir, scale)
    raw = [(r.page_id, r.http_status, r.body) for r in pages.collect()]
    want = {(r["page_id"], r["pos"]): r for r in feed_model.stage(raw)}
    got = {(r.page_id, r.pos): r.asDict() for r in feed.stage_sale_events(pages).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        expected = want[key]
        for column, value in row.items():
            if column.endswith("_details"):
                assert (None if value is None else json.loads(value)) == expected[column], (key, column)
            elif column == "asset_contract_date":
                continue
            else:
                assert value == expected[column], (key, column, value, expected[column])


def test_staging_columns(spark, data_dir):
    staged = feed.stage_sale_events(_pages(spark, data_dir, "sf0.001"))
    assert staged.columns == feed.STAGED_COLUMNS
    types = dict(staged.dtypes)
    assert types["quantity"] == "decimal(38,0)" and types["event_time"] == "timestamp"


def test_backfill_progress_reads_last_event(spark, data_dir):
    pages = _pages(spark, data_dir, "sf0.01")
    got = {r.page_id: r for r in feed.backfill_progress(pages).collect()}
    for r in pages.collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            assert r.page_id not in got
            continue
        if not isinstance(doc.get("asset_events"), list):
            assert r.page_id not in got
            continue
        events = doc["asset_events"]
        assert got[r.page_id].event_count == len(events)
        if events and isinstance(events[-1], dict):
            last = feed_model._time(events[-1].get("created_date"))
            assert got[r.page_id].last_event_time == (None if last is None else last.replace(tzinfo=None))


def test_feed_event_repeats_counts(spark, data_dir):
    pages = _pages(spark, data_dir, "sf0.01")
    staged = feed.stage_sale_events(pages)
    repeats = feed.feed_event_repeats(staged).collect()
    by_key = {}
    for r in staged.select("event_id", "event_time", "page_id").collect():
        by_key.setdefault((r.event_id, r.event_time), []).append(r.page_id)
    want = {k: v for k, v in by_key.items() if len(v) > 1}
    assert {(r.event_id, r.event_time) for r in repeats} == set(want)
    for r in repeats:
        p = want[(r.event_id, r.event_time)]
        assert (r.occurrences, r.pages, r.first_page, r.last_page) == (len(p), len(set(p)), min(p), max(p))


PRICE_CASES = [
    # (amount, decimals, scaled, legacy)
    (None, 18, None, None),
    ("1500000000000000000", 18, 1.5, 1.5),
    ("1500000000000000000", None, 1.5, 1.5),
    ("500000000000000000", 18, 0.5, 0.5),
    ("1", 18, 1e-18, 1e-18),
    ("25000000000000000000", 18, 25.0, 25.0),
    ("2500000", 6, 2.5, 2.5e-12),
    ("1000000000000000000", 0, 1e18, None),
    ("123456789012345678901234567890", 18, 123456789012.34567, 123456789012.34567),
]


def test_price_scaling(spark):
    from mintscope.functions.prices import legacy_scaled_price, scaled_price

    df = spark.createDataFrame([(a, d) for a, d, _, _ in PRICE_CASES], "amount string, decimals int")
    rows = df.select(
        scaled_price(F.col("amount"), F.col("decimals")).alias("p"),
        legacy_scaled_price(F.col("amount"), F.col("decimals")).alias("l"),
    ).collect()
    for (amount, decimals, price, legacy), r in zip(PRICE_CASES, rows):
        assert r.p == price, (amount, decimals)
        assert r.l == legacy, (amount, decimals)


def test_price_audit_lists_differences(spark, data_dir):
    pages = _pages(spark, data_dir, "sf0.01")
    audit = feed.price_scaling_audit(pages)
    for r in audit.collect():
        assert r.legacy_price is None or abs(r.legacy_price - r.price) > 1e-9 * max(abs(r.price), abs(r.legacy_price))
    staged = feed.stage_sale_events(pages).filter(F.col("payment_symbol") == "USDC").count()
    assert audit.filter(F.col("payment_symbol") == "USDC").count() <= staged


def test_invalid_pages_are_rejected(spark):
    # Pages made up for the test: one good, one with a bad auction type, one
    # missing a permalink, one cut off mid-text and one throttled fetch.
    def event(**over):
        e = {
            "id": 7, "event_type": "successful", "created_date": "2021-10-01T10:00:00",
            "auction_type": "dutch", "quantity": "1", "total_price": "1000000000000000000",
            "payment_token": {"symbol": "ETH", "decimals": 18},
            "asset": {"id": 1, "name": "n", "description": None, "permalink": "u", "image_url": None,
                      "asset_contract": {"created_date": "2021-01-01T00:00:00"},
                      "collection": {"slug": "s", "name": "c"}, "owner": None},
        }
        e.update(over)
        return e

    asset_without_link = dict(event()["asset"])
    del asset_without_link["permalink"]
    bodies = [
        (1, 200, json.dumps({"asset_events": [event()]})),
        (2, 200, json.dumps({"asset_events": [event(auction_type="vickrey")]})),
        (3, 200, json.dumps({"asset_events": [event(asset=asset_without_link)]})),
        (4, 200, json.dumps({"asset_events": [event()]})[:40]),
        (5, 429, '{"detail": "throttled"}'),
        (6, 200, json.dumps({"detail": "no events here"})),
        (7, 200, json.dumps({"asset_events": [event(event_type="offer_entered", auction_type="x")]})),
        (8, 200, json.dumps({"asset_events": [event(quantity="1.5")]})),
        (9, 200, json.dumps({"asset_events": [event()]}) + " trailing text"),
        (10, 200, json.dumps({"asset_events": [event()]}) + "\n  "),
    ]
    pages = spark.createDataFrame(
        [(p, None, None, s, b) for p, s, b in bodies],
        "page_id bigint, fetched_at timestamp, request_cursor string, http_status int, body string",
    )
    got = {r.page_id: r.reason for r in feed.validate_pages(pages).collect()}
    assert got == {2: "invalid_value", 3: "missing_key", 4: "malformed_json", 5: "http_status",
                   6: "no_events", 8: "invalid_value", 9: "malformed_json"}
    staged = feed.stage_sale_events(pages).collect()
    assert sorted((r.page_id, r.total_price, r.collection_url) for r in staged) == [
        (1, 1.0, "https://marketplace.example/collection/s"),
        (10, 1.0, "https://marketplace.example/collection/s"),
    ]


def test_page_files_stage_like_the_page_table(spark, data_dir, scratch):
    pages = _pages(spark, data_dir, "sf0.01")
    good = pages.filter(F.col("http_status") == 200).orderBy("page_id").collect()
    for r in good:
        with open(f"{scratch}/page-{r.page_id:06d}.json", "w", encoding="utf-8") as out:
            out.write(r.body)
    files = feed.read_page_files(spark, scratch)
    assert sorted(r.page_id for r in files.collect()) == [r.page_id for r in good]
    cols = ["page_id", "pos", "event_id", "event_time", "asset_id", "total_price"]
    from_files = feed.stage_sale_events(files).select(*cols).collect()
    from_table = feed.stage_sale_events(pages).select(*cols).collect()
    assert sorted(from_files) == sorted(from_table)


def test_backfill_range_is_inclusive(spark, data_dir):
    pages = _pages(spark, data_dir, "sf0.01")
    staged = feed.stage_sale_events(pages)
    times = sorted(r.event_time for r in staged.select("event_time").collect())
    lo, hi = times[10], times[-10]
    bounded = feed.stage_sale_events(pages, start=lo, end=hi)
    assert bounded.count() == sum(1 for t in times if lo <= t <= hi)


def test_page_bodies_must_be_one_json_object_with_an_event_list(spark):
    bodies = {
        '{"asset_events": []}': None,
        ' {"asset_events": [{"a": "]}"}]} \n': None,
        '{"asset_events": []} {"more": 1}': "malformed_json",
        '{"asset_events": []}}': "malformed_json",
        '{"asset_events": []}] trailing text': "malformed_json",
        "{'asset_events': []}": "malformed_json",
        '{"asset_events": [], "a": "x\ny"}': "malformed_json",
        '{"asset_events": [': "malformed_json",
        "": "malformed_json",
        '"text"': "no_events",
        '{"asset_events": "[1]"}': "no_events",
        '{"other": []}': "no_events",
    }
    pages = spark.createDataFrame(
        [(i, None, None, 200, body) for i, body in enumerate(bodies)],
        "page_id long, fetched_at timestamp, request_cursor string, http_status int, body string",
    )
    found = {r.page_id: r.reason for r in feed.validate_pages(pages).select("page_id", "reason").collect()}
    assert [found.get(i) for i in range(len(bodies))] == list(bodies.values())
