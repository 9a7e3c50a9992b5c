"""The log topic: Kafka in production, stored records or text files otherwise.

All readers return the topic-record shape of ``schemas.TOPIC_RECORDS``
(kafka_partition, kafka_offset, broker_ts, topic_name, msg_key, payload), so
every job downstream works the same on Kafka, on a stored copy of the topic
and on plain text logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.schemas import TOPIC_RECORDS

DEFAULT_TOPIC = "weblog-lines"


def kafka_to_records(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the topic-record shape."""
    return df.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("topic").alias("topic_name"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def text_to_records(df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Turn text-file lines into topic records, each line its own payload.

    Text files carry no broker time or offsets: the file's modification time
    stands in for the broker time and a hash of the file name for the
    partition.  A table read numbers lines with an id unique within the read;
    a stream, which cannot, uses a hash of file and line, stable across
    retries (identical lines of one file then share a position, which
    counting does not mind).
    """
    path = F.col("_metadata.file_path")
    offset = F.xxhash64(path, F.col("value")) if df.isStreaming else F.monotonically_increasing_id()
    return df.select(
        F.pmod(F.xxhash64(path), F.lit(2**31 - 1)).cast("int").alias("kafka_partition"),
        offset.alias("kafka_offset"),
        F.col("_metadata.file_modification_time").alias("broker_ts"),
        F.lit(topic).alias("topic_name"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(F.col("value"), "UTF-8").alias("payload"),
    )


def _reader(reader, fmt: str, options: dict):
    reader = reader.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def read_log_stream(
    spark: SparkSession,
    format: str = "kafka",
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    **options: str,
) -> DataFrame:
    """Subscribe to the log topic as a stream, from the newest offsets by default.

    ``format="kafka"`` needs ``kafka.bootstrap.servers`` in ``options``;
    rate limits such as ``maxOffsetsPerTrigger`` pass through.  ``"parquet"``
    streams stored topic records from ``path`` and ``"text"`` streams log files.
    """
    if format == "kafka":
        opts = {"subscribe": topic, "startingOffsets": "latest", **options}
        return kafka_to_records(_reader(spark.readStream, "kafka", opts).load())
    if format == "text":
        return text_to_records(_reader(spark.readStream, "text", options).load(path), topic)
    reader = _reader(spark.readStream.schema(TOPIC_RECORDS), format, options)
    return reader.load(path)


def read_logs(
    spark: SparkSession,
    format: str = "kafka",
    path: str | None = None,
    topic: str = DEFAULT_TOPIC,
    **options: str,
) -> DataFrame:
    """Read the whole log topic as a table, from the earliest offsets."""
    if format == "kafka":
        opts = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
            **options,
        }
        return kafka_to_records(_reader(spark.read, "kafka", opts).load())
    if format == "text":
        return text_to_records(_reader(spark.read, "text", options).load(path), topic)
    return _reader(spark.read.schema(TOPIC_RECORDS), format, options).load(path)


def to_log_lines(records: DataFrame) -> DataFrame:
    """The payload cast to text, as a plain monitor reads it: ``log_line`` only.

    The JSON string encoding is not undone (``operators.topic.decode_records``
    does that); substring matching works on either form.
    """
    return records.select(F.col("payload").cast("string").alias("log_line"))


def with_ingest_time(df: DataFrame, column: str = "ts") -> DataFrame:
    """Stamp rows with processing time.  Every row of a micro-batch gets the
    same value, so windows on it count arrivals per trigger, not event time."""
    return df.withColumn(column, F.current_timestamp())


def write_logs(lines: DataFrame, format: str = "kafka", path: str | None = None,
               topic: str = DEFAULT_TOPIC, checkpoint: str | None = None, **options: str):
    """Publish encoded payloads (column ``payload``) without a key.

    Works on tables and on streams: a stream needs ``checkpoint`` and returns
    its running query.  ``format="kafka"`` writes to ``topic``; any file format
    writes to ``path``.
    """
    values = lines.select(F.col("payload").alias("value"))
    writer = values.writeStream if lines.isStreaming else values.write
    writer = writer.format(format)
    if format == "kafka":
        writer = writer.option("topic", topic)
    for key, value in options.items():
        writer = writer.option(key, value)
    if lines.isStreaming:
        writer = writer.option("checkpointLocation", checkpoint)
        return writer.start(path) if path else writer.start()
    if format != "kafka":
        writer = writer.mode("append")
    return writer.save(path) if path else writer.save()
