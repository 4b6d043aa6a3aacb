"""Reading the landed tables with declared schemas.

A table named ``name`` is the Parquet data at ``{folder}/{name}.parquet``.
"""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickboard import schemas

SCHEMAS: dict[str, T.StructType] = {
    "quote_ticks": schemas.TICKS,
    "note_ticks": schemas.TICKS,
    "quote_messages": schemas.MESSAGES,
    "poll_responses": schemas.RESPONSES,
    "envelope_lines": schemas.ENVELOPE_LINES,
    "instruments": schemas.INSTRUMENTS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _status(spark: SparkSession, path: str):
    """The path's file system and location, asked through Spark so that any store works."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _status(spark, path)
    return store.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _status(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of everything in a folder."""
    store, where = _status(spark, path)
    return [entry.getPath().getName() for entry in store.listStatus(where)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    store, where = _status(spark, path)
    store.delete(where, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed table as a file stream: ``{name}.parquet`` files arriving in ``folder``.

    ``{name}.parquet`` may be a single file or a folder of part files.
    """
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)


def read_topic(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """A message stream from any source that Spark can read, with the payload ``value`` as text.

    ``schema`` is for file sources; topic sources bring their own. Payloads may be bytes or text.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    messages = reader.load()
    return messages.withColumn("value", messages["value"].cast("string"))
