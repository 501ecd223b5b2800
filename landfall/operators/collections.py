"""Tagging and merging collections whose schemas differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F, types as T


def tag_source(df: DataFrame, name: str, column: str = "source") -> DataFrame:
    """Set ``column`` to the constant ``name``.

    An existing column of that name is replaced in place (same position),
    so no second column appears.
    """
    return df.withColumn(column, F.lit(name))


def _is_text_clash(a: T.DataType, b: T.DataType) -> bool:
    atomic = (T.NumericType, T.BooleanType, T.StringType, T.DateType, T.TimestampType,
              T.TimestampNTZType)
    return (isinstance(a, atomic) and isinstance(b, atomic) and a != b
            and (isinstance(a, T.StringType) or isinstance(b, T.StringType)))


def _with_text(mine: T.DataType, other: T.DataType, name: str) -> T.DataType:
    """``mine`` with text in place of every value, at any depth, that clashes with ``other``'s."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    if isinstance(mine, nested) or isinstance(other, nested):
        if type(mine) is not type(other) and not isinstance(mine, T.NullType) and not isinstance(other, T.NullType):
            raise TypeError(f"column {name!r} is {mine.simpleString()} on one side "
                            f"and {other.simpleString()} on the other")
    if isinstance(mine, T.StructType) and isinstance(other, T.StructType):
        theirs = {f.name: f.dataType for f in other.fields}
        return T.StructType([T.StructField(f.name, _with_text(f.dataType, theirs.get(f.name, f.dataType),
                                                              f"{name}.{f.name}"), f.nullable)
                             for f in mine.fields])
    if isinstance(mine, T.ArrayType) and isinstance(other, T.ArrayType):
        return T.ArrayType(_with_text(mine.elementType, other.elementType, name), mine.containsNull)
    if isinstance(mine, T.MapType) and isinstance(other, T.MapType):
        return T.MapType(_with_text(mine.keyType, other.keyType, name),
                         _with_text(mine.valueType, other.valueType, name), mine.valueContainsNull)
    return T.StringType() if _is_text_clash(mine, other) else mine


def _reconcile(df: DataFrame, other: DataFrame) -> DataFrame:
    """Cast columns of ``df`` whose types clash with ``other``'s, so that a union by name succeeds.

    Text against a number, boolean or time becomes text, also inside structs,
    arrays and maps (with ANSI mode a union would otherwise cast text to a
    number and fail on words).  A struct, array or map against another kind
    of type is refused.  Numeric pairs are left for Spark to widen (int with
    double gives double).
    """
    theirs = {f.name: f.dataType for f in other.schema.fields}
    for f in df.schema.fields:
        target = _with_text(f.dataType, theirs.get(f.name, f.dataType), f.name)
        if target != f.dataType:
            df = df.withColumn(f.name, F.col(f"`{f.name}`").cast(target))
    return df


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union by column name, filling columns (and nested fields) a side lacks with nulls.

    Columns keep the order of first appearance: the first frame's columns,
    then those found only in later frames.  Duplicates are kept.
    """
    def pair(a: DataFrame, b: DataFrame) -> DataFrame:
        return _reconcile(a, b).unionByName(_reconcile(b, a), allowMissingColumns=True)
    return reduce(pair, dfs)


def schema_report(merged: DataFrame, sides: dict[str, DataFrame]) -> list[tuple]:
    """Rows ``(column, type, in side 1, in side 2, ...)`` describing a merged schema."""
    names = {k: set(v.columns) for k, v in sides.items()}
    return [(f.name, f.dataType.simpleString(), *[f.name in names[k] for k in sides])
            for f in merged.schema.fields]
