"""Ids derived from natural keys, so reruns and later batches reproduce them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(kind: str, *parts: Column | str) -> Column:
    """md5 of the JSON array [kind, parts...], each part as a string (nulls kept as null)."""
    cols = [F.lit(kind)] + [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.md5(F.to_json(F.array(*cols)))
