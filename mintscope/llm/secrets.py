"""Finding credentials in texts, confirmed by their structure.

Three plain patterns find assignments, access keys and long hexadecimal runs.
Beyond these, every long base64 or hexadecimal run is decoded and reported only
if its bytes parse as what they claim to be:

* ``key``: a private key in DER (a sequence whose nested lengths add up and that
  starts with a version number) or in the OpenSSH format (length-prefixed fields);
* ``signed_token``: a header, a payload and a signature joined by dots, where the
  header is JSON that names its algorithm.

So random identifiers and encoded pictures are left alone.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.corpus import by_row, id_and_text, read_corpus

KINDS = ("assign", "access", "hex", "key", "signed_token")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The look-behind only saves time: a run can't be matched from its middle anyway.
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}")
# A line break may be written out, as in JSON.
_BREAK = re.compile(r"\r?\n|(?:\\r)?\\n")
_ENCODED = re.compile(
    r"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\n))[A-Za-z0-9+/_-]{32,}(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]+)*={0,2}"
)
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]{16,})")

SPANS = "array<struct<kind: string, start: long, end: long>>"


def _decoded(text: str) -> bytes:
    """The bytes of a base64 text in either alphabet, up to its last whole one; empty if it isn't base64."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    text = text[:-1] if len(text) % 4 == 1 else text
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element in ``data``; None if the lengths don't add up."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at : at + width], "big")
            at += width
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def private_key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` begins with, in DER or OpenSSH form; 0 if there is none.

    The key's nested lengths decide; what follows it doesn't matter.
    """
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return len(data) if at + 4 < len(data) else 0
    if data[:1] != b"\x30" or len(data) < 2:
        return 0
    width = data[1] & 0x7F if data[1] & 0x80 else 0
    size = 2 + width + (int.from_bytes(data[2 : 2 + width], "big") if width else data[1])
    outer = _der_parts(data[:size])
    inner = _der_parts(outer[0][1]) if outer and len(outer) == 1 else None
    is_key = bool(inner) and len(inner) >= 3 and inner[0][0] == 0x02 and inner[0][1] in (b"\0", b"\1")
    return size if is_key else 0


def _key_end(run: str) -> int:
    """Where in ``run``, base64 in lines, the private key at its start ends; 0 if there is none."""
    size = private_key_size(_decoded(_BREAK.sub("", run)))
    end = -(-size * 4 // 3)
    for line_break in _BREAK.finditer(run) if size else ():
        if line_break.start() < end:
            end += len(line_break[0])
    return end


def is_signed_header(text: str) -> bool:
    """Whether ``text`` is the encoded header of a signed token."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):  # not JSON, or nested deeper than any header
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, end exclusive, by start and then kind as in ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _ANY_HEX.finditer(text):
        size = private_key_size(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))
        found += [("key", m.start(), m.start() + 2 * size)] if size else []
    for m in _ENCODED.finditer(text):
        end = _key_end(m[0])
        found += [("key", m.start(), m.start() + end)] if end else []
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if is_signed_header(m[1])]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _row(doc_id: int | None, text: str) -> dict:
    spans = [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text)]
    return {"doc_id": doc_id, "spans": spans}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs``; no spans where a text is null, empty or clean."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])
    rows = id_and_text(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(by_row(_row, schema, "doc_id", "text"), f"doc_id long, spans {SPANS}")


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mark``."""
    kept, at = [], 0
    for _, start, end in find_secrets(text or ""):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets replaced in ``text``, and ``n_chars``, if there, counted anew where that changed it."""

    def run(batches):
        for batch in batches:
            at, counted = batch.schema.get_field_index("text"), batch.schema.get_field_index("n_chars")
            before = batch.column(at).to_pylist()
            after = [redact(text) for text in before]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(after, batch.schema.field(at).type))
            if counted >= 0:
                sizes = [n if a == b else len(b) for n, a, b in zip(batch.column(counted).to_pylist(), before, after, strict=True)]
                batch = batch.set_column(counted, batch.schema.field(counted), pa.array(sizes, batch.schema.field(counted).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each plain kind, and all spans as text."""
    plain = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return scan_secrets(read_corpus(spark, tables_dir)).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
