"""Small helpers that several corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.session import run_dir
from tickboard.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many marks behind it as it takes to be no column of the frame."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def settle(df: DataFrame, name: str) -> DataFrame:
    """Writes a frame to the shared working folder and reads it back.

    Later steps start from these files, so a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class KeyFilter:
    """A bitmap that tells which 64-bit keys may be in a set; it has no false negatives.

    It takes 2**bits / 8 bytes, whatever the size of the set, so it may be broadcast. When a set
    outgrows it, more keys pass and the exact join after it has more to do; results stay the same.
    """

    def __init__(self, keys: DataFrame, column: str | Column = "key", bits: int = 25):
        self.mask = np.uint64(2**bits - 1)
        place = F.col(column) if isinstance(column, str) else column
        place = place.bitwiseAND(F.lit(2**bits - 1))
        rows = (
            keys.select(F.shiftright(place, 6).cast("int").alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
            .toArrow()
        )
        words = np.zeros(2**bits // 64, dtype=np.int64)
        words[np.asarray(rows["word"])] = np.asarray(rows["bits"])
        self.words = keys.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.uint64) & self.mask
        return (self.words.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
