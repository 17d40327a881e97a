"""Stream sources, sinks and the batch-versioned tables streams maintain.

Sources are Structured Streaming readers: Kafka where the connector is on
the class path, otherwise a file stream over landed Parquet with the same
columns. Every stream keeps its progress in a checkpoint folder, so a
restart resumes after the last committed micro-batch.

Stateful jobs that keep tables beside the stream write them from
``foreachBatch`` into a folder per batch id (``batch=<id>``), overwriting
it. A micro-batch that is re-run after a failure rewrites the same folder,
so each batch lands exactly once whatever the number of attempts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.session import path_exists

MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files under ``path`` (a folder or one file),
    oldest first, every existing file included (the earliest offset).
    Files count whatever their modification date, so late uploads are read."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """The ad topic as raw records: key, value, topic, partition, offset,
    timestamp. Needs the Kafka connector on the class path."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "true")
            .load()
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def run_to_parquet(stream: DataFrame, target: str, checkpoint: str,
                   partition_by: list[str] | None = None) -> None:
    """Process everything available into an exactly-once Parquet sink."""
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str) -> None:
    """Process everything available, one ``handler(batch, batch_id)`` call
    per micro-batch."""
    (stream.writeStream.foreachBatch(handler)
     .option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def write_batch(df: DataFrame, table: str, batch_id: int | str, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows into ``table/batch=<id>``, replacing any
    earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/batch={batch_id}")


def publish_batch(df: DataFrame, table: str, batch_id: int | str) -> None:
    """Add one micro-batch's rows, once, to a table that another stream follows.

    The rows are written aside and moved to ``table/batch=<id>`` in one step, so a
    follower never sees half a batch. A batch that is there was published by an
    earlier attempt and stays as it is: a follower may have read its files already.
    The file system must rename folders atomically, as HDFS and POSIX ones do.
    """
    spark = df.sparkSession
    aside, place = f"{table}/_unpublished/{batch_id}", f"{table}/batch={batch_id}"
    if path_exists(spark, place):
        return
    df.write.mode("overwrite").parquet(aside)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (aside, place))
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target):
        raise RuntimeError(f"could not publish {place}")


def make_folder(spark: SparkSession, path: str) -> str:
    """``path``, which exists from now on, so that a stream can follow it before anything lands there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def read_batches(spark: SparkSession, table: str, schema: T.StructType | str,
                 before: float | None = None, after: float | None = None) -> DataFrame:
    """All complete batches of a batch table (optionally only those with a
    smaller or a larger id), without the ``batch`` column.

    Where there are none, the planner sees that and leaves out joins with them.
    """
    done = [path for path in complete_batches(spark, table, before) if after is None or batch_number(path) > after]
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema).where(F.lit(False))


def latest_version(spark: SparkSession, table: str, before: float | None = None) -> str | None:
    """Path of the newest complete ``batch=<id>`` folder, or None."""
    return max(complete_batches(spark, table, before), key=batch_number, default=None)


def complete_batches(spark: SparkSession, table: str, before: float | None = None) -> list[str]:
    """Paths of the batch folders whose write was finished."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [status.getPath().getParent().toString() for status in found]
    return [path for path in folders if before is None or batch_number(path) < before]


def batch_number(path: str) -> float:
    """The place of a batch folder: its number, or for ``<number>-end`` just after that batch."""
    number = path.rsplit("=", 1)[-1]
    return int(number.removesuffix("-end")) + (0.5 if number.endswith("-end") else 0)
