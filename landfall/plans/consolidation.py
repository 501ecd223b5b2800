"""One table of readings from landings of the topic that overlap.

Landed readings no longer say where they stood in the topic, so equal readings can't be
told apart.  What one landing holds twice was sent twice; what two landings hold once
each is taken for the same reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.functions.decode import flatten_location
from landfall.schemas import FLAT_READING_COLUMNS, READING
from landfall.sinks.json_array import read_json_array

#: Copies of a row that one task writes in a row.
COPIES = 10_000


def largest_counts(landings: list[DataFrame]) -> DataFrame:
    """Every distinct row as often as in the landing that holds it most often (nulls and NaN equal themselves)."""
    columns = landings[0].columns
    counts = [landing.groupBy(*columns).agg(F.count("*").alias("_n")) for landing in landings]
    most = reduce(DataFrame.unionByName, counts).groupBy(*columns).agg(F.max("_n").alias("_n"))
    # A row with very many copies is dealt to several tasks before it is written out.
    parts = most.select(*columns, "_n", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPIES))).alias("_part"))
    copies = F.least(F.lit(COPIES), F.col("_n") - F.col("_part") * COPIES).cast("int")
    return (parts.repartition(*columns, "_part")
            .select(*columns, F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).drop("_copy"))


def consolidate_landed_readings(spark: SparkSession, backfills: list[str], streams: list[str], path: str) -> DataFrame:
    """Write the readings of all landings to the Parquet table ``path`` and return it.

    ``backfills`` are JSON array documents or folders of them, ``streams`` folders of JSON Lines that a stream
    landed, read through its commit log.  Readings without any value are left out.
    """
    landings = [flatten_location(df).select(*FLAT_READING_COLUMNS) for df in (
        *(read_json_array(spark, document, READING) for document in backfills),
        *(spark.read.schema(READING).json(folder) for folder in streams))]
    known = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in FLAT_READING_COLUMNS))
    largest_counts([landing.where(known) for landing in landings]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
