"""Decoding of topic messages: bytes -> text -> typed struct -> columns.

``from_json`` runs in permissive mode: one message always gives one row, a
value that does not fit its declared type nulls only that field, and input
that is not a JSON object nulls every field.  Optionally the raw text of
malformed payloads is kept in a corrupt-record column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from landfall.schemas import READING


def text_of(column: str = "value") -> Column:
    """Binary payload read as UTF-8; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def payload_text(df: DataFrame, column: str = "value", keep: Iterable[str] = (),
                 alias: str | None = None) -> DataFrame:
    """Keep ``keep`` columns and the payload cast from bytes to text."""
    return df.select(*keep, text_of(column).alias(alias or column))


_CORRUPT = "_corrupt_record"


def parse_json(df: DataFrame, schema: T.StructType = READING, column: str = "value",
               corrupt_column: str | None = None, alias: str = "data",
               keep: Iterable[str] = ()) -> DataFrame:
    """Parse a JSON text column into a struct ``alias`` of ``schema``.

    A value that does not fit its declared type nulls only that field, but
    input that is not one complete JSON object (truncated, plain text, an
    array, ``null``) nulls every field: Spark keeps the fields read before a
    syntax error, so flagged payloads are checked once more for being a
    whole object.  Junk after a complete object is ignored.  With
    ``corrupt_column`` the struct also holds the raw text of every malformed
    payload.
    """
    flag = corrupt_column or _CORRUPT
    full = T.StructType(schema.fields + [T.StructField(flag, T.StringType())])
    keep = list(keep)
    # Parse once into its own column, produced by a one-element explode.  The
    # checks below read that column, so the parse is not repeated per field,
    # and later filters on decoded fields cannot be pushed below the
    # generator, so parsing is never pulled back into (possibly fewer) scan
    # tasks or duplicated inside a filter.
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": flag, "allowSingleQuotes": "false"}
    parsed = F.from_json(column, full, options)
    raw = df.select(*keep, F.col(column).alias("_text"), F.explode(F.array(parsed)).alias("_raw"))
    r = F.col("_raw")
    # The second check runs only for flagged rows (the condition short-circuits).
    broken = r[flag].isNotNull() & F.json_object_keys("_text").isNull()
    fields = [F.when(~broken, r[f.name]).alias(f.name) for f in schema.fields]
    if corrupt_column:
        fields.append(r[flag].alias(flag))
    return raw.select(*keep, F.when(r.isNotNull(), F.struct(*fields)).alias(alias))


def expand_struct(df: DataFrame, column: str = "data", keep: Iterable[str] = ()) -> DataFrame:
    """Lift one level of struct fields to top-level columns."""
    return df.select(*keep, f"{column}.*")


def decode_readings(df: DataFrame, schema: T.StructType = READING, column: str = "value",
                    keep: Iterable[str] = (), corrupt_column: str | None = None) -> DataFrame:
    """Payload bytes to typed reading columns, keeping ``keep`` envelope columns.

    Cast, parse and expansion run in one pass; ``from_json`` is evaluated
    once per message (see :func:`parse_json`).
    """
    keep = list(keep)
    text = payload_text(df, column, keep, alias="_payload")
    parsed = parse_json(text, schema, "_payload", corrupt_column, keep=keep)
    return expand_struct(parsed, "data", keep)


def flatten_location(df: DataFrame, column: str = "location") -> DataFrame:
    """Replace the nested location with ``lat`` and ``lon`` columns in place."""
    cols = []
    for name in df.columns:
        if name == column:
            cols += [F.col(f"{column}.lat").alias("lat"), F.col(f"{column}.lon").alias("lon")]
        else:
            cols.append(F.col(name))
    return df.select(*cols)
