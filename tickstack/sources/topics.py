"""Message topics: a Kafka topic, or offline a folder of files with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.schemas import MESSAGE
from tickstack.sinks.topics import ARRIVAL, header_value
from tickstack.sources.files import FILES_PER_BATCH, read_parquet, stream_parquet


def read_topic(
    spark: SparkSession,
    *,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    stream: bool = True,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    max_offsets_per_trigger: int = 10_000_000,
    options: dict | None = None,
) -> DataFrame:
    """Messages (key, value, topic, partition, offset, timestamp, timestampType).

    With ``bootstrap_servers`` the Kafka source subscribes to ``topic`` from
    ``starting_offsets`` and tolerates expired offsets unless ``fail_on_data_loss``;
    ``min_partitions`` splits topic partitions into more tasks so payload parsing uses every
    core.  A stream takes at most ``max_offsets_per_trigger`` messages in one micro-batch, or
    ``max_files_per_trigger`` files, so a backlog is worked off in several.  This needs the Kafka connector on the classpath.  Otherwise the messages are parquet
    files under ``path`` with the same columns."""
    if bootstrap_servers:
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if stream:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        # Publishers that replay carry the original arrival in a header; Kafka stamps its own time.
        arrival = F.coalesce(F.try_to_timestamp(header_value(ARRIVAL)), F.col("timestamp"))
        return reader.option("includeHeaders", "true").load().withColumn("timestamp", arrival).select(*MESSAGE.fieldNames())
    if path is None:
        raise ValueError("read_topic needs bootstrap_servers and topic, or a path")
    if stream:
        return stream_parquet(spark, path, MESSAGE, max_files_per_trigger)
    return read_parquet(spark, path, MESSAGE)
