"""Envelope text files: one envelope per line, with file and line number.

Spark's text source splits large files across tasks, so line numbers are
rebuilt without a single-task pass: each split is a block of consecutive lines,
and a line's number is the count of lines in earlier blocks of its file plus its
position within its block. Only the small per-block count table is windowed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """source_file, line_no (from 1), value for every line of the text files at ``path``.

    Lines end at a line feed.

    A stream gives source_file and value only: a line's number depends on
    lines of its file that may arrive in other micro-batches.
    """
    if stream:
        return spark.readStream.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("source_file"), "value"
        )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    blocks = lines.groupBy("source_file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    before = F.sum("_lines").over(
        Window.partitionBy("source_file")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.withColumn("_before", F.coalesce(before, F.lit(0)))
    numbered = lines.join(blocks, ["source_file", "_block"])
    return numbered.select(
        "source_file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "value",
    )
