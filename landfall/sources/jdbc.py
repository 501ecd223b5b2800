"""Relational tables over JDBC, read whole or in parallel id ranges.

A :class:`TableSource` names either a JDBC table or a file export of it
(Parquet, ORC, ...).  Connection settings are checked before anything is
read, so a job with missing credentials fails fast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class TableSource:
    """Where a table lives: ``url``/``table`` for JDBC, or ``path`` for a file export."""

    table: str
    url: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.path is None

    def validate(self) -> TableSource:
        """Raise before any read when the settings are incomplete."""
        if self.is_jdbc:
            missing = [k for k in ("url", "table", "user", "password") if not getattr(self, k)]
            if missing:
                raise ValueError(f"missing connection settings: {', '.join(missing)}")
        elif not self.table:
            raise ValueError("missing table name")
        return self

    def jdbc_options(self) -> dict[str, str]:
        # Database times without a zone stay so; rows are fetched in batches, as some drivers
        # otherwise hold a whole range in memory.
        opts = {"url": self.url, "dbtable": self.table, "user": self.user, "password": self.password,
                "preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        if self.driver:
            opts["driver"] = self.driver
        return opts


@dataclass(frozen=True)
class RangeSplit:
    """Read in ``splits`` parallel ranges of an integral column.

    Bounds default to the column's minimum and maximum.  The ranges only
    decide how rows are divided among tasks: rows below, above or outside the
    bounds, and nulls, still land in the first or last range.
    """

    column: str
    splits: int
    lower: int | None = None
    upper: int | None = None


def range_predicates(column: str, lower: int, upper: int, splits: int) -> list[str]:
    """SQL predicates that cut a column into ``splits`` ranges covering every row once.

    The first range also takes nulls and values below ``lower``; the last
    takes values above ``upper``.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    if splits == 1 or upper <= lower:
        return ["1 = 1"]
    span = upper - lower + 1
    splits = min(splits, span)
    cuts = [lower + (span * i) // splits for i in range(1, splits)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def jdbc_split_options(source: TableSource, split: RangeSplit, lower: int, upper: int) -> dict[str, str]:
    """JDBC options reading ``source`` in ``split.splits`` ranges of ``split.column``.

    Spark's own partitioning leaves the first and last ranges open, so rows
    outside ``[lower, upper]`` and nulls are still read.
    """
    return {**source.jdbc_options(), "partitionColumn": split.column, "lowerBound": str(lower),
            "upperBound": str(upper), "numPartitions": str(split.splits)}


def jdbc_bounds_query(source: TableSource, column: str) -> str:
    """A subquery the database answers with the column's minimum and maximum."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source.table}) bounds"


def _bounds(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def read_table(spark: SparkSession, source: TableSource, split: RangeSplit | None = None) -> DataFrame:
    """Read a whole table, optionally in parallel ranges of an id column.

    Over JDBC the split becomes Spark's own ``partitionColumn`` options, whose
    first and last partitions are open-ended, so no row is lost; the bounds
    come from a ``MIN``/``MAX`` query the database answers.  On a file export
    the same range predicates become pushed-down Parquet filters; an export
    written in key order (as database dumps are) keeps ranges in disjoint row
    groups, so the ranges together still read the data about once.
    """
    source.validate()
    if source.is_jdbc:
        base = spark.read.format("jdbc").options(**source.jdbc_options())
        if split is None or split.splits <= 1:
            return base.load()
        lower, upper = split.lower, split.upper
        if lower is None or upper is None:
            probe = (spark.read.format("jdbc")
                     .options(**{**source.jdbc_options(), "dbtable": jdbc_bounds_query(source, split.column)})
                     .load().first())
            lower = probe["lo"] if lower is None else lower
            upper = probe["hi"] if upper is None else upper
        if lower is None or upper is None or upper <= lower:
            return base.load()
        return spark.read.format("jdbc").options(**jdbc_split_options(source, split, lower, upper)).load()

    whole = spark.read.format(source.format).options(**source.options).load(source.path)
    if split is None or split.splits <= 1:
        return whole
    lower, upper = split.lower, split.upper
    if lower is None or upper is None:
        lo, hi = _bounds(whole, split.column)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return whole
    parts = [whole.where(p) for p in range_predicates(split.column, lower, upper, split.splits)]
    return reduce(DataFrame.unionAll, parts)


def read_jdbc(spark: SparkSession, url: str, table: str, user: str, password: str,
              driver: str | None = None, partitioning: RangeSplit | None = None) -> DataFrame:
    """Read a whole JDBC table, optionally in parallel ranges (see :func:`read_table`)."""
    return read_table(spark, TableSource(table, url=url, user=user, password=password, driver=driver),
                      partitioning)
