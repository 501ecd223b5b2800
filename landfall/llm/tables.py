"""Small helpers that the training-data operators share."""

from __future__ import annotations

import ctypes
import gc
import os
from base64 import b64decode
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.session import shared_root

#: File of byte-level merge ranks, in the folder of public tokenizers.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Results that a worker remembers in each generation, to bound its memory.
REMEMBERED = 120_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut.

    The files survive the loss of any executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


@lru_cache(maxsize=2)
def merge_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and their merge ranks, read by the driver (``folder`` defaults to TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def release_memory() -> None:
    """Give the memory that a finished task left free back to the system, as its Python worker lives on."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


class Remembered(dict):
    """Results of a function by argument.

    Memory stays bounded: a full dictionary becomes the old generation and a new one is begun,
    into which those still in use move back.
    """

    def __init__(self, function):
        super().__init__()
        self.function = function
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value
