"""Append-only result tables, for batch writes and streaming queries.

A target is a folder path. Streams write through ``foreachBatch`` into one
sub-folder per micro-batch id, replaced whole on a replay, so a restart after
a failure repeats and loses no row; the checkpoint records which batches ran.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickboard.session import prefer_rocksdb_state, settings
from tickboard.sources.tables import exists, folder_names


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append a bounded result to the Parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _held(df: DataFrame, path: str, days: Collection[date | None]) -> DataFrame:
    """What the table at ``path``, partitioned by ``day``, holds of some days; other days are not read."""
    known = df.sparkSession.read.schema(df.schema).parquet(path)
    return known.where(F.col("day").isin(*[d for d in days if d is not None]) | F.col("day").isNull())


def append_new(df: DataFrame, path: str, key: str, days: Collection[date | None]) -> None:
    """Append the rows whose ``key`` the table at ``path``, partitioned by ``day``, does not hold yet.

    All rows of a key have one day, which is in ``days``, and belong to one run. So a repeated run,
    or one after a stop, adds nothing twice, and only those days are read.
    """
    if exists(df.sparkSession, path):
        df = df.join(_held(df, path, days).select(key).distinct(), key, "left_anti").select(*df.columns)
    append(df, path, ["day"])


def replace(df: DataFrame, path: str) -> None:
    """Write a bounded result to ``path``, replacing what a previous run wrote there."""
    df.write.mode("overwrite").parquet(path)


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a result table written by this module, with its declared columns only."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole table that a complete-mode stream wrote under ``path``."""
    batches = sorted((int(name.split("=")[1]) for name in folder_names(spark, path)), reverse=True)
    for batch in batches:
        if exists(spark, f"{path}/batch={batch}/_SUCCESS"):
            return spark.read.parquet(f"{path}/batch={batch}")
    raise ValueError(f"no batch was written to {path}")


def batch_writer(
    path: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    ``transform`` runs per micro-batch on bounded data, which allows operators a
    stream does not support, such as window-function ranking.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def write_new_rows(batch: DataFrame, batch_id: int, path: str, key: str, days: Collection[date | None]) -> None:
    """Write a micro-batch to ``path/batch=<id>``, by ``day``, without keys that earlier batches wrote.

    Copies are found however late they come, since the table itself tells what it holds. As all rows
    of a key have one day, only the ``days`` of the batch are read.
    """
    if batch_id > 0 and exists(batch.sparkSession, path):
        with_id = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        known = _held(with_id, path, days).where(F.col("batch") < batch_id)
        batch = batch.join(known.select(key).distinct(), key, "left_anti").select(*batch.columns)
    batch.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch={batch_id}")


def table_writer(
    table: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending to a named table, which it makes if need be.

    The table is partitioned by ``batch``, and a replayed batch replaces its own partition. So a
    table takes the rows of one stream only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        if not out.sparkSession.catalog.tableExists(table):
            empty = out.limit(0).withColumn("batch", F.lit(batch_id).cast("long"))
            empty.write.partitionBy("batch").format("parquet").saveAsTable(table)
        _replace_partition(out, table, "batch", str(batch_id))

    return write


def replace_days(df: DataFrame, table: str, days: Collection[date]) -> None:
    """Replace the rows of a named table on some days with those of ``df``, whose ``day`` is one of them.

    The table is partitioned by ``day`` and made if need be. Other days stay as they are, so a run can
    be repeated. A given day without rows is left empty.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.limit(0).write.partitionBy("day").format("parquet").saveAsTable(table)
    held = {row[0] for row in spark.table(table).where(F.col("day").isin(*days)).select("day").distinct().collect()}
    found = {row[0] for row in df.select("day").distinct().collect()}
    # An empty result would clear the whole table here.
    if found:
        columns = spark.table(table).columns
        # As an option of the writer, named tables ignore this and lose all other days.
        with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            df.select(*columns).write.mode("overwrite").insertInto(table)
    for day in held - found:
        _replace_partition(df.limit(0), table, "day", f"DATE'{day}'")


def _replace_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Write ``df`` as one partition of a named table, also when it is empty."""
    rest = ", ".join(f"`{c}`" for c in df.sparkSession.table(table).columns if c != column)
    df.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION ({column} = {value}) SELECT {rest} FROM {{rows}}", rows=df)


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    session_settings: Mapping[str, str] | None = None,
    writer_for: Callable[..., Callable[[DataFrame, int], None]] = batch_writer,
) -> StreamingQuery:
    """Start a streaming query appending ``df`` (optionally transformed per batch) to ``path``.

    ``session_settings`` hold for this query only. With ``writer_for=table_writer``, ``path`` is
    the name of a table.
    """
    prefer_rocksdb_state(df.sparkSession)
    writer = (
        df.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer_for(path, transform))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with settings(df.sparkSession, session_settings or {}):
        return writer.start()


def start_complete(
    df: DataFrame,
    path: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming aggregation in complete mode, writing the whole result of each batch.

    Each batch gets its own folder, so readers (``read_latest``) never see half a table.
    """
    prefer_rocksdb_state(df.sparkSession)
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(path, transform))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_batches(
    df: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    session_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write``, which may feed several tables.

    ``session_settings`` hold for this query only.
    """
    prefer_rocksdb_state(df.sparkSession)
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with settings(df.sparkSession, session_settings or {}):
        return writer.start()
