"""HTML fragments used by the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def image_link(url: Column, img_url: Column) -> Column:
    """``<a href="URL"><img src=IMG height=150></a>``; NULL if either part is NULL."""
    return F.concat(
        F.lit('<a href="'), url, F.lit('"><img src='), img_url, F.lit(" height=150></a>")
    )
