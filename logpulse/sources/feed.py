"""The metrics feed as text: JSON lines, one folder per feed (``run_id=N``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_metrics_feed(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read exported feed lines as (feed_id, line_no, received_at, line).

    Text files keep no line numbers or receipt times: ``received_at`` is the
    file's modification time and the feed id comes from the ``run_id=N``
    folder the exporter writes.  A table read numbers lines with an id unique
    within the read; a stream, which cannot, uses a hash of file and line, so
    among lines with equal ``seq`` the choice is arbitrary but repeatable.
    """
    if stream:
        df = spark.readStream.schema("value string, run_id bigint").option("basePath", path).text(path)
        line_no = F.xxhash64(F.col("_metadata.file_path"), F.col("value"))
    else:
        df = spark.read.option("basePath", path).text(path)
        line_no = F.monotonically_increasing_id()
    return df.select(
        F.col("run_id").cast("long").alias("feed_id"),
        line_no.alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )
