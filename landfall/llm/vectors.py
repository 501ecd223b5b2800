"""Which vectors can be compared, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows ``id``, ``vector`` with finite numbers that aren't all zero, of the most common length."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & sound)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """A row of doubles for each vector."""
    return np.array([np.asarray(v, np.float64) for v in vectors])
