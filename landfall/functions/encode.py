"""Row serialisation as JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Timestamp formats with microseconds, so JSON round trips lose nothing.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_write_options() -> dict[str, str]:
    """Options for JSON writers and readers that keep timestamps exact."""
    return {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}


def row_json(columns=None) -> Column:
    """One JSON object per row; null fields are omitted, so all-null gives ``{}``."""
    target = F.struct(*columns) if columns else F.struct("*")
    return F.to_json(target, json_write_options())


def encode_json(df: DataFrame, key: str | None = None, alias: str = "json") -> DataFrame:
    """Serialise each row to a JSON string, optionally keeping a key column beside it."""
    cols = [F.col(c) for c in df.columns]
    out = [row_json(cols).alias(alias)]
    return df.select(*([F.col(key)] if key else []), *out)
