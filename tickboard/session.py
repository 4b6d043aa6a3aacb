"""Session settings and the shared working folder of jobs."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is made and set as the
    checkpoint folder. On a cluster the setting is needed, since executors do
    not share a folder of the driver's machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tickboard-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the working folder for one run of the job ``name``."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Change session settings for a while; a streaming query keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for streaming state unless the session names a provider.

    Hopping-window state holds a row per open window and symbol (90 per tick for
    15-minute windows every 10 s). The default provider keeps every loaded version
    in the JVM heap; RocksDB keeps state off-heap and on local disk. A restarted
    query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


# For streams that write all their results in the batch that brings the rows.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


# For streams of many small batches: each batch writes three small log files, and this way of writing
# them takes a quarter of the time of the default one on local disks.
QUICK_LOGS = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
}


def few_states(spark: SparkSession) -> dict[str, str]:
    """A setting for streams whose state is small: at most one part of the state per core.

    Every part is opened and saved anew in each micro-batch, however little it holds.
    """
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": str(parts)}
