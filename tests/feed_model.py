"""Plain-Python statements of the feed rules, used to check the Spark jobs.

They read pages one by one with the ``json`` module and apply the load
rules row by row, in the most direct way, on small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
ASSET_KEYS = ("id", "name", "description", "permalink", "image_url", "asset_contract", "collection")
ROLES = (("seller", "seller"), ("winner", "winner_account"), ("from", "from_account"), ("to", "to_account"))


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _is_int(v) -> bool:
    t = _text(v)
    return t is not None and re.fullmatch(r"-?\d+", t) is not None and -(2**63) <= int(t) < 2**63


def _time(v):
    t = _text(v)
    if t is None or not ISO.match(t):
        return None
    try:
        return datetime.fromisoformat(t.replace("Z", "+00:00").replace(" ", "T"))
    except ValueError:
        return None


def _is_sale(e) -> bool:
    return isinstance(e, dict) and e.get("event_type") == "successful" and e.get("asset") is not None


def page_reason(status, body):
    if status != 200:
        return "http_status"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("asset_events"), list):
        return "no_events"
    sales = [e for e in doc["asset_events"] if _is_sale(e)]
    for e in sales:
        a = e["asset"]
        ok = (
            "id" in e and isinstance(a, dict) and all(k in a for k in ASSET_KEYS)
            and isinstance(a["asset_contract"], dict) and "created_date" in a["asset_contract"]
            and isinstance(a["collection"], dict) and "slug" in a["collection"] and "name" in a["collection"]
        )
        if not ok:
            return "missing_key"
    for e in sales:
        a = e["asset"]
        q, p = _text(e.get("quantity")), _text(e.get("total_price"))
        ok = (
            _is_int(e["id"]) and _is_int(a["id"]) and _time(e.get("created_date")) is not None
            and (e.get("auction_type") is None or e.get("auction_type") in ("dutch", "english", "min_price"))
            and (q is None or re.fullmatch(r"\d{1,38}", q) is not None)
            and (p is None or re.fullmatch(r"\d+", p) is not None)
        )
        if not ok:
            return "invalid_value"
    return None


def _account(obj):
    if obj is None:
        return None, None, None
    user = obj.get("user")
    return (None if user is None else _text(user.get("username"))), _text(obj.get("address")), obj


def stage(pages):
    """Staged rows of valid pages as dicts (details kept as parsed JSON)."""
    rows = []
    for page_id, status, body in pages:
        if page_reason(status, body) is not None:
            continue
        for pos, e in enumerate(json.loads(body)["asset_events"]):
            if not _is_sale(e):
                continue
            a = e["asset"]
            token = e.get("payment_token")
            amount = _text(e.get("total_price"))
            decimals = 18 if token is None or token.get("decimals") is None else int(token["decimals"])
            slug = _text(a["collection"]["slug"])
            row = {
                "page_id": page_id, "pos": pos, "event_id": int(_text(e["id"])),
                "event_time": _time(e["created_date"]).replace(tzinfo=None),
                "auction_type": e.get("auction_type"), "contract_address": _text(e.get("contract_address")),
                "quantity": None if e.get("quantity") is None else Decimal(_text(e["quantity"])),
                "payment_symbol": None if token is None else _text(token.get("symbol")),
                "total_price": None if amount is None else float(f"{amount}E-{decimals}"),
                "asset_id": int(_text(a["id"])), "asset_name": _text(a["name"]),
                "asset_description": _text(a["description"]), "asset_url": _text(a["permalink"]),
                "asset_img_url": _text(a["image_url"]), "asset_details": a,
                "collection_slug": slug, "collection_name": _text(a["collection"]["name"]),
                "collection_url": None if slug is None else "https://marketplace.example/collection/" + slug,
                "collection_details": a["collection"],
            }
            for role, key in ROLES + (("owner", None),):
                obj = a.get("owner") if key is None else e.get(key)
                name, addr, details = _account(obj)
                row[f"account_{role}_user_name"] = name
                row[f"account_{role}_address"] = addr
                row[f"account_{role}_details"] = details
            rows.append(row)
    return rows


def order_key(r):
    return (-r["event_time"].timestamp(), -r["event_id"], r["page_id"], r["pos"])


class Store:
    """A warehouse held in dicts keyed by natural keys."""

    def __init__(self, accounts, collections, assets, sales):
        self.accounts = dict(accounts)  # address -> user_name
        self.collections = dict(collections)  # slug -> name
        self.assets = dict(assets)  # asset id -> (url, collection slug)
        self.urls = {v[0] for v in self.assets.values() if v[0] is not None}
        self.sales = set(sales)  # (id, time)
        self.appended = {}

    def load(self, batch):
        batch = sorted(batch, key=order_key)
        for r in batch:
            for role in ("seller", "winner", "from", "to", "owner"):
                addr = r[f"account_{role}_address"]
                if addr is not None and addr not in self.accounts:
                    self.accounts[addr] = r[f"account_{role}_user_name"]
        for r in batch:
            s = r["collection_slug"]
            if s is not None and s not in self.collections:
                self.collections[s] = r["collection_name"]
        cands = [
            r for r in batch
            if r["collection_slug"] in self.collections and r["account_owner_address"] in self.accounts
            and r["asset_id"] not in self.assets
            and (r["asset_url"] is None or r["asset_url"] not in self.urls)
        ]
        first_id = {}
        for r in cands:
            first_id.setdefault(r["asset_id"], r)
        taken = set()
        for r in [r for r in cands if first_id[r["asset_id"]] is r]:
            if r["asset_url"] is not None:
                if r["asset_url"] in taken:
                    continue
                taken.add(r["asset_url"])
            self.assets[r["asset_id"]] = (r["asset_url"], r["collection_slug"])
        self.urls |= taken
        for r in batch:
            key = (r["event_id"], r["event_time"])
            if r["asset_id"] in self.assets and key not in self.sales:
                self.sales.add(key)
                self.appended[key] = (r["asset_id"], self.assets[r["asset_id"]][1], r["account_seller_address"], r["total_price"])
