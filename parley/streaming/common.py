"""Stream sources and the per-batch changelog sink shared by the jobs.

Stateful jobs run a streaming aggregation in ``update`` mode: each
micro-batch emits the keys whose state changed, with their new values.
``changelog_writer`` commits those rows under the batch id (see
:mod:`parley.sources.sinks`), so a batch that Spark replays after a failure
supersedes its own earlier attempt.  ``read_changelog`` resolves the
current table: per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parley.sources import sinks


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of rows from files landing under ``path``, in arrival order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def batch_key(batch_id: int) -> str:
    """Commit key of a micro-batch; sorts in batch order."""
    return f"batch-{batch_id:012d}"


def changelog_writer(root: str):
    """foreachBatch function committing each batch's rows with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.commit_attempt(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), root,
                             key=batch_key(batch_id))
    return write


def read_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The current table: for every key, its row from the latest batch."""
    log = sinks.read_committed(spark, root)
    if log is None:
        return None
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def set_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store, which spills state to local disk.

    Only applied when the session has not chosen a provider itself.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
