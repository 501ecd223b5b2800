"""Delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T


def read_csv(spark: SparkSession, path: str, header: bool = True,
             schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read CSV with a header and no type inference: every column is text.

    Quotes are escaped by doubling them, as spreadsheet exports do, so quoted
    commas, quotes and edge spaces survive byte for byte.  Empty fields read
    as null.
    """
    reader = (spark.read.option("header", str(header).lower())
              .option("inferSchema", "false")
              .option("sep", sep)
              .option("quote", '"')
              .option("escape", '"')
              .option("encoding", "UTF-8")
              .option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
