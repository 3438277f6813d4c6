"""Landed pages of the marketplace sale-event feed.

A page is one fetched response: ``{"next", "previous", "asset_events": [...]}``.
Pages are checked whole before anything is loaded (a page with one bad
successful sale is rejected with its reason), then flattened into one typed
staging row per single-asset successful sale.  Every event is parsed with a
declared schema whose leaves are text, so values are validated before they
are typed, and nested objects are kept as raw JSON so their unknown fields
survive in the ``*_details`` columns.  All parsing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope import schemas
from mintscope.functions.prices import legacy_scaled_price, scaled_price
from mintscope.functions.timebucket import to_utc_timestamp_literal

# Prefix of a collection's page URL; the slug is appended.
COLLECTION_URL_PREFIX = "https://marketplace.example/collection/"

# Keys every successful single-asset event must carry, by object.
REQUIRED_EVENT_KEYS = ("id",)
REQUIRED_ASSET_KEYS = (
    "id",
    "name",
    "description",
    "permalink",
    "image_url",
    "asset_contract",
    "collection",
)
REQUIRED_CONTRACT_KEYS = ("created_date",)
REQUIRED_COLLECTION_KEYS = ("slug", "name")

# Rejection reasons, in the order they are tested.
REASONS = ("http_status", "malformed_json", "no_events", "missing_key", "invalid_value")

# ISO 8601 date-time as the feed writes it: date, optional time, fraction, zone.
ISO_TIME = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
INTEGER = r"^-?\d+\z"
NON_NEGATIVE_INTEGER = r"^\d+\z"
QUANTITY = r"^\d{1,38}\z"

ROLE_OBJECTS = (
    ("seller", "seller"),
    ("winner", "winner_account"),
    ("from", "from_account"),
    ("to", "to_account"),
)

STAGED_COLUMNS = [
    "page_id",
    "pos",
    "event_id",
    "event_time",
    "auction_type",
    "contract_address",
    "quantity",
    "payment_symbol",
    "total_price",
    "asset_id",
    "asset_name",
    "asset_description",
    "asset_contract_date",
    "asset_url",
    "asset_img_url",
    "asset_details",
    "collection_slug",
    "collection_name",
    "collection_url",
    "collection_details",
] + [
    f"account_{role}_{field}"
    for role in ("seller", "winner", "from", "to", "owner")
    for field in ("user_name", "address", "details")
]


def read_event_pages(spark: SparkSession, path: str) -> DataFrame:
    """The landed page table at ``path`` with its declared columns."""
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.EVENT_PAGES.fields]
    )


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages stored one JSON document per file under ``path``.

    Each file is read whole (a page may span many lines).  ``page_id`` is the
    number in the file name and ``fetched_at`` the file's modification time;
    files carry only successful fetches, so ``http_status`` is 200.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.regexp_extract(F.col("path"), r"(\d+)[^/]*$", 1).cast("bigint").alias("page_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(None).cast("string").alias("request_cursor"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def spread_pages(pages: DataFrame) -> DataFrame:
    """Pages spread over the cluster's cores.

    Each page holds hundreds of events that are parsed several times, so a
    few large pages in one file must not be parsed by one task.
    """
    return pages.repartition("page_id")


def is_json_document(text: Column | str) -> Column:
    """``text`` is exactly one JSON value; an object may repeat a key.

    Spark's parser ignores what follows the first value.  So the text is put into a list before
    its own hash, and must come back with that hash as the second element: text that ends the
    list early, or adds elements, doesn't.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.coalesce(F.try_variant_get(pair, "$[1]", "string") == mark, F.lit(False))


def has_event_list(text: Column | str) -> Column:
    """``text`` is a JSON object whose ``asset_events`` is an array."""
    return F.from_json(text, "asset_events array<string>")["asset_events"].isNotNull()


def _try_cast(value: Column, type_name: str) -> Column:
    """``value`` cast to ``type_name``, NULL where it does not convert."""
    return value.try_cast(type_name)


def _has(keys: Column, *names: str) -> Column:
    """All of ``names`` are keys of the object (NULL keys: not an object)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.coalesce(F.array_contains(keys, name), F.lit(False))
    return cond


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def parsed_events(pages: DataFrame) -> DataFrame:
    """One row per element of every parsable page's ``asset_events``.

    Columns: the page columns, ``pos`` (0-based), the raw event text, its
    fields as text (``e``), the asset fields as text (``a``) and the raw
    nested objects.  Nothing is typed or checked yet.
    """
    body = F.from_json("body", schemas.PAGE_BODY)
    exploded = pages.select(
        "page_id",
        "fetched_at",
        "http_status",
        F.posexplode(body.getField("asset_events")).alias("pos", "event"),
    )
    with_event = exploded.withColumn("e", F.from_json("event", schemas.EVENT))
    asset = F.col("e.asset")
    return with_event.withColumn("a", F.from_json(asset, schemas.ASSET)).withColumn(
        "c", F.from_json(F.col("a.collection"), schemas.COLLECTION_REF)
    )


def _is_sale(e: Column) -> Column:
    return F.coalesce(e.getField("event_type") == "successful", F.lit(False)) & e.getField(
        "asset"
    ).isNotNull()


def _event_problems(events: DataFrame) -> DataFrame:
    """Per event of a successful single-asset sale: missing-key and bad-value flags."""
    e, a = F.col("e"), F.col("a")
    event_keys = F.json_object_keys("event")
    asset_keys = F.json_object_keys(e.getField("asset"))
    contract_keys = F.json_object_keys(F.get_json_object(e.getField("asset"), "$.asset_contract"))
    collection_keys = F.json_object_keys(a.getField("collection"))
    missing = ~(
        _has(event_keys, *REQUIRED_EVENT_KEYS)
        & _has(asset_keys, *REQUIRED_ASSET_KEYS)
        & _has(contract_keys, *REQUIRED_CONTRACT_KEYS)
        & _has(collection_keys, *REQUIRED_COLLECTION_KEYS)
    )
    event_id = e.getField("id")
    asset_id = a.getField("id")
    created = e.getField("created_date")
    auction = e.getField("auction_type")
    quantity = e.getField("quantity")
    amount = e.getField("total_price")
    valid = (
        _matches(event_id, INTEGER)
        & _try_cast(event_id, "bigint").isNotNull()
        & _matches(asset_id, INTEGER)
        & _try_cast(asset_id, "bigint").isNotNull()
        & _matches(created, ISO_TIME)
        & _try_cast(created, "timestamp").isNotNull()
        & (auction.isNull() | auction.isin(*schemas.AUCTION_TYPES))
        & (quantity.isNull() | _matches(quantity, QUANTITY))
        & (amount.isNull() | _matches(amount, NON_NEGATIVE_INTEGER))
    )
    return events.filter(_is_sale(e)).select(
        "page_id", missing.alias("missing"), (~missing & ~valid).alias("invalid")
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Pages that must be rejected whole, with the first reason that applies.

    ``http_status``: not 200; ``malformed_json``: the body is not JSON;
    ``no_events``: no ``asset_events`` array; ``missing_key``: a successful
    single-asset event lacks a required key; ``invalid_value``: such an
    event has an id, time, auction type, quantity or amount that cannot be
    stored.  Other events and unknown keys are never checked.
    """
    pages = spread_pages(pages)
    is_json = is_json_document("body")
    has_events = has_event_list("body")
    page_reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(~is_json, F.lit("malformed_json"))
        .when(~has_events, F.lit("no_events"))
    )
    head = pages.select("page_id", page_reason.alias("reason"))
    checked = head.filter(F.col("reason").isNull()).select("page_id")
    per_page = (
        _event_problems(parsed_events(pages.join(checked, "page_id", "left_semi")))
        .groupBy("page_id")
        .agg(F.max(F.col("missing").cast("int")).alias("m"), F.max(F.col("invalid").cast("int")).alias("i"))
        .select(
            "page_id",
            F.when(F.col("m") == 1, F.lit("missing_key"))
            .when(F.col("i") == 1, F.lit("invalid_value"))
            .alias("reason"),
        )
    )
    return head.filter(F.col("reason").isNotNull()).unionByName(
        per_page.filter(F.col("reason").isNotNull())
    )


def valid_pages(pages: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Pages that pass :func:`validate_pages`."""
    rejected = validate_pages(pages) if rejected is None else rejected
    return pages.join(rejected.select("page_id"), "page_id", "left_anti")


def _account(raw: Column, role: str) -> list[Column]:
    parsed = F.from_json(raw, schemas.ACCOUNT_REF)
    return [
        parsed.getField("user").getField("username").alias(f"account_{role}_user_name"),
        parsed.getField("address").alias(f"account_{role}_address"),
        raw.alias(f"account_{role}_details"),
    ]


def stage_events(events: DataFrame, start=None, end=None, url_prefix: str = COLLECTION_URL_PREFIX) -> DataFrame:
    """Typed staging rows from :func:`parsed_events` of valid pages."""
    e, a, c = F.col("e"), F.col("a"), F.col("c")
    token = e.getField("payment_token")
    event_time = _try_cast(e.getField("created_date"), "timestamp")
    sales = events.filter(_is_sale(e))
    if start is not None:
        sales = sales.filter(event_time >= to_utc_timestamp_literal(start))
    if end is not None:
        sales = sales.filter(event_time <= to_utc_timestamp_literal(end))
    slug = c.getField("slug")
    cols = [
        F.col("page_id"),
        F.col("pos"),
        _try_cast(e.getField("id"), "bigint").alias("event_id"),
        event_time.alias("event_time"),
        e.getField("auction_type").alias("auction_type"),
        e.getField("contract_address").alias("contract_address"),
        _try_cast(e.getField("quantity"), "decimal(38,0)").alias("quantity"),
        token.getField("symbol").alias("payment_symbol"),
        scaled_price(e.getField("total_price"), _try_cast(token.getField("decimals"), "int")).alias(
            "total_price"
        ),
        _try_cast(a.getField("id"), "bigint").alias("asset_id"),
        a.getField("name").alias("asset_name"),
        a.getField("description").alias("asset_description"),
        _try_cast(a.getField("asset_contract").getField("created_date"), "timestamp").alias(
            "asset_contract_date"
        ),
        a.getField("permalink").alias("asset_url"),
        a.getField("image_url").alias("asset_img_url"),
        e.getField("asset").alias("asset_details"),
        slug.alias("collection_slug"),
        c.getField("name").alias("collection_name"),
        F.concat(F.lit(url_prefix), slug).alias("collection_url"),
        a.getField("collection").alias("collection_details"),
    ]
    for role, key in ROLE_OBJECTS:
        cols += _account(e.getField(key), role)
    cols += _account(a.getField("owner"), "owner")
    return sales.select(*cols)


def stage_sale_events(
    pages: DataFrame, start=None, end=None, rejected: DataFrame | None = None
) -> DataFrame:
    """One typed staging row per successful single-asset sale of a valid page.

    Repeats are kept; ``start``/``end`` bound ``event_time`` inclusively.
    """
    return stage_events(parsed_events(spread_pages(valid_pages(pages, rejected))), start, end)


def backfill_progress(pages: DataFrame) -> DataFrame:
    """How far back in time the backfill reached with each page.

    One row per page whose body has an ``asset_events`` array:
    ``event_count`` elements, and the time of the last one (the oldest, as
    the feed runs backwards); NULL when the array is empty or that time is
    missing or invalid.
    """
    events = F.from_json("body", schemas.PAGE_BODY).getField("asset_events")
    last = F.get(events, F.size(events) - 1)
    created = F.get_json_object(last, "$.created_date")
    last_time = F.when(_matches(created, ISO_TIME), _try_cast(created, "timestamp"))
    return (
        pages.filter(
            is_json_document("body")
            & has_event_list("body")
        )
        .select("page_id", "fetched_at", F.size(events).alias("event_count"), last_time.alias("last_event_time"))
    )


def feed_event_repeats(staged: DataFrame) -> DataFrame:
    """Sale events delivered more than once, within or across pages."""
    return (
        staged.groupBy(F.col("event_id"), F.col("event_time"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("page_id").alias("pages"),
            F.min("page_id").alias("first_page"),
            F.max("page_id").alias("last_page"),
        )
        .filter(F.col("occurrences") > 1)
    )


def price_scaling_audit(pages: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Staged events whose price under the legacy scaling rule differs.

    ``price`` scales the amount by the token's decimals (18 when absent);
    ``legacy_price`` divides amounts shorter than 18 characters by 10^18
    whatever the decimals, and fails (NULL) for zero decimals.
    """
    events = parsed_events(valid_pages(pages)).filter(_is_sale(F.col("e")))
    e = F.col("e")
    amount = e.getField("total_price")
    decimals = F.coalesce(_try_cast(e.getField("payment_token").getField("decimals"), "int"), F.lit(18))
    rows = events.filter(amount.isNotNull()).select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        _try_cast(e.getField("id"), "bigint").alias("event_id"),
        e.getField("payment_token").getField("symbol").alias("payment_symbol"),
        amount.alias("amount"),
        decimals.alias("decimals"),
        scaled_price(amount, decimals).alias("price"),
        legacy_scaled_price(amount, decimals).alias("legacy_price"),
    )
    differs = F.abs(F.col("legacy_price") - F.col("price")) > F.lit(tolerance) * F.greatest(
        F.abs("price"), F.abs("legacy_price")
    )
    return rows.filter(F.col("legacy_price").isNull() | differs)
