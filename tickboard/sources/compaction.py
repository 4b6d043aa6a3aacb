"""Merging the many small files that a stream leaves in its result table.

A table that is compacted from time to time has numbered versions, each a folder that a stream can
append to: ``path/version=0``, ``path/version=1`` and so on. A compaction writes the next version
and leaves the one before it as it is. Spark marks a finished folder, which makes it the current one,
so a run that stops halfway changes nothing. Old versions may be deleted once nobody reads them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickboard.sources.tables import exists, folder_names

FILE_BYTES = 128 * 2**20


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    names = folder_names(spark, path) if exists(spark, path) else []
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows now, and that its stream goes on appending to."""
    done = [n for n in _numbers(spark, path, "version") if exists(spark, f"{path}/version={n}/_SUCCESS")]
    return f"{path}/version={max(done, default=0)}"


def files_by_day(rows: DataFrame, day: Column) -> DataFrame:
    """Per day: day, rows, files that hold rows of it, and bytes, its share of their size."""
    file = rows.select(day.alias("day"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    parts = file.groupBy("file", "day").agg(F.count("*").alias("rows"), F.max("size").alias("size"))
    whole = parts.groupBy("file").agg(F.sum("rows").alias("file_rows"))
    return (
        parts.join(whole, "file")
        .groupBy("day")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            F.sum(F.col("size") * F.col("rows") / F.col("file_rows")).alias("bytes"),
        )
    )


def compact(
    spark: SparkSession, path: str, checkpoint: str, schema: T.StructType, day: Column, file_bytes: int = FILE_BYTES
) -> str:
    """Write the table's rows to a new version with one file per day, and return its folder.

    A day of more than ``file_bytes`` gets one more file for each further ``file_bytes``. The stream
    must be stopped meanwhile; restart it with the same checkpoint and the returned folder. If it
    stopped in the middle of a batch, it would write that batch again, so it has to finish it first.
    """
    old = current_version(spark, path)
    batches = _numbers(spark, old, "batch")
    if not batches:
        return old
    if not exists(spark, f"{checkpoint}/commits/{batches[-1]}"):
        raise ValueError(f"batch {batches[-1]} is not finished: restart the stream before compacting {path}")
    rows = spark.read.schema(schema).parquet(old)
    days = files_by_day(rows, day).select("day", F.ceil(F.greatest(F.col("bytes") / file_bytes, F.lit(1))).cast("int").alias("n"))
    # One row per day of the table's life.
    sizes = sorted(days.collect(), key=lambda r: (r.day is not None, r.day))
    plan, total = [], 0
    for d, n in sizes:
        plan.append((d, total, n))
        total += n
    new = f"{path}/version={_numbers(spark, path, 'version')[-1] + 1}"
    places = F.broadcast(spark.createDataFrame(plan, "file_day date, first_file int, n int"))
    columns = [f.name for f in schema.fields]
    dealt = rows.join(places, day.eqNullSafe(F.col("file_day"))).withColumn(
        "file", (F.col("first_file") + F.pmod(F.xxhash64(*columns), F.col("n"))).cast("int")
    )
    merged = dealt.repartitionById(max(total, 1), "file").select(*columns, F.lit(batches[-1]).alias("batch"))
    merged.write.partitionBy("batch").parquet(new)
    return new
