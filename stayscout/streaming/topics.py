"""Sources and sinks for review messages. Each message has a ``message_id`` and a ``value``."""

import re
from dataclasses import dataclass
from itertools import batched
from time import sleep, time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamWriter

from stayscout.sources.filesystem import FileStore

MESSAGE_SCHEMA = "message_id bigint, value binary"

_OFFSET_BITS = 48
_STAGED = "_STAGED"
_OBJECT_STORE_TICK_SECONDS = 1
_PART_FILE = re.compile(r"part-(\d+)-.*[.-]c(\d+)(\.\w+)?\.parquet")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    batch_size: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a streaming DataFrame."""
        return self.as_messages(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends message values with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return messages.select("value").writeStream.format("kafka").options(**options)

    def reader_options(self) -> dict[str, str]:
        """Return the Spark Kafka source options for this topic."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
        }
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return options

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving ``message_id`` from partition and offset."""
        message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col(
            "offset"
        )
        return records.select(message_id.alias("message_id"), "value")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, read oldest first, ``files_per_batch`` at a time."""

    folder: str
    files_per_batch: int = 1000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's messages as a streaming DataFrame."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        if FileStore(spark, self.folder).is_file(self.folder):
            parent, _, name = self.folder.rpartition("/")
            # The file stream source rejects a single file path, but accepts a glob that matches it.
            return reader.schema(MESSAGE_SCHEMA).parquet(f"{parent or '.'}/{{{name}}}")
        return reader.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def is_staged(self, spark: SparkSession, name: str) -> bool:
        """Return whether :meth:`stage` has completed for this name."""
        return FileStore(spark, self.folder).exists(f"{self._staging(name)}/{_STAGED}")

    def stage(self, messages: DataFrame, name: str, messages_per_file: int) -> None:
        """Write sorted messages in parallel to a staging directory hidden from stream readers."""
        df = messages.select("message_id", col("value").cast("binary"))
        writer = df.write.option("maxRecordsPerFile", messages_per_file)
        writer.parquet(self._staging(name), mode="overwrite")
        FileStore(messages.sparkSession, self.folder).touch(
            f"{self._staging(name)}/{_STAGED}"
        )

    def release(self, spark: SparkSession, name: str, pause_seconds: float = 0) -> None:
        """Move the remaining staged files into the topic, one batch at a time.

        Streams order files by modification time, so each file gets a unique millisecond timestamp.
        Object stores set their own timestamps, so there the next batch waits for the clock to advance.
        """
        store = FileStore(spark, self.folder)
        staging_dir = self._staging(name)
        matches = filter(None, map(_PART_FILE.fullmatch, store.names(staging_dir)))
        moves = sorted(
            (
                f"{self.folder}/{name}-{int(m[1]):07d}-{int(m[2]):07d}.parquet",
                f"{staging_dir}/{m[0]}",
            )
            for m in matches
        )
        for batch in batched(moves, self.files_per_batch):
            timestamped_moves = [
                (src, dst, mtime_ms)
                for mtime_ms, (dst, src) in enumerate(batch, _now_ms())
            ]
            store.move_all(timestamped_moves)
            _, last_file, last_mtime_ms = timestamped_moves[-1]
            if store.modified_ms(last_file) == last_mtime_ms:
                sleep(max(pause_seconds, (last_mtime_ms + 1 - _now_ms()) / 1000))
            else:
                sleep(max(pause_seconds, _OBJECT_STORE_TICK_SECONDS))

    def _staging(self, name: str) -> str:
        return f"{self.folder}/_staged/{name}"


def _now_ms() -> int:
    return time_ns() // 1_000_000
