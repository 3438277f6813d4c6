"""Reading fields of JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(doc: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object as text.

    A JSON string gives its value unquoted and any other value its JSON
    text; a missing key, JSON null or NULL text gives NULL.
    """
    return F.get_json_object(F.col(doc) if isinstance(doc, str) else doc, f"$.{key}")
