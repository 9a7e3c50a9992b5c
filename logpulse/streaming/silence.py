"""Alarms for topic partitions that have gone silent.

Each batch stores when its partitions were active, as spans.  The silences are
the gaps between all spans so far, so records may be read in any order.  What a
batch changes about the alarms goes to the alarm table: an alarm raised, closed
since records returned, or withdrawn since a record from within the silence
came late.  A batch that runs again replaces its earlier write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampType

from logpulse.operators.spans import SILENCE_SECONDS, join_spans, record_spans, silences
from logpulse.session import folder_names, path_exists
from logpulse.streaming.ledger import latest_per_key, read_batches, write_batch
from logpulse.streaming.monitor import COMPACT_EVERY, start_query

_SPANS = "kafka_partition int, first timestamp, last timestamp"
ALARMS = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("silent_since", TimestampType()),
    StructField("alarm_at", TimestampType()),
    StructField("resumed_at", TimestampType()),
    StructField("withdrawn", BooleanType()),
])


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches that are stored completely in a folder."""
    names = [n for n in folder_names(spark, folder) if n.startswith("batch_id=")]
    return sorted(int(n.split("=")[1]) for n in names if path_exists(spark, f"{folder}/{n}/_SUCCESS"))


def read_spans(spark: SparkSession, path: str, before_batch: int | None = None, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """When each partition was active, as if only batches before ``before_batch`` existed.

    ``earlier/batch_id=N`` holds the joined spans of all batches before ``N``, so
    only the newest of these and the batches since are read.
    """
    before = float("inf") if before_batch is None else before_batch
    start = max([n for n in _batches(spark, f"{path}/earlier") if n <= before], default=0)
    paths = [f"{path}/earlier/batch_id={start}"] if start else []
    paths += [f"{path}/spans/batch_id={n}" for n in _batches(spark, f"{path}/spans") if start <= n < before]
    stored = spark.read.schema(_SPANS).parquet(*paths) if paths else spark.createDataFrame([], _SPANS)
    return join_spans(stored, ["kafka_partition"], seconds)


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alarms of ``after`` that are new or changed, and those of ``before`` that no longer hold."""
    old = before.select("kafka_partition", "silent_since", F.struct("alarm_at", "resumed_at").alias("old"))
    new = after.select("kafka_partition", "silent_since", F.struct("alarm_at", "resumed_at").alias("new"))
    both = old.join(new, ["kafka_partition", "silent_since"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("kafka_partition", "silent_since", F.coalesce("new", "old")["alarm_at"].alias("alarm_at"),
                       F.col("new.resumed_at").alias("resumed_at"), F.col("new").isNull().alias("withdrawn"))


def start_silence_alarm(records: DataFrame, path: str, checkpoint: str, *, seconds: int = SILENCE_SECONDS,
                        trigger: str = "5 seconds", available_now: bool = False, name: str | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Watch a stream of topic records and keep a table of alarms in ``path``.

    An alarm is raised as soon as any partition has a record from more than
    ``seconds`` after the silent one's last.  When the whole topic is silent no
    batch runs; ``alarms_at`` then tells which alarms hold at a given moment.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(record_spans(batch, seconds), f"{path}/spans", batch_id)
        earlier = read_spans(spark, path, batch_id, seconds)
        if batch_id and batch_id % compact_every == 0:
            write_batch(earlier, f"{path}/earlier", batch_id)
        now = read_spans(spark, path, batch_id + 1, seconds)
        write_batch(_changes(silences(earlier, seconds), silences(now, seconds)).coalesce(1), f"{path}/alarms", batch_id)

    return start_query(records.writeStream.foreachBatch(write), checkpoint, trigger, available_now, name)


def current_alarms(spark: SparkSession, path: str) -> DataFrame:
    """The alarm table as of the latest batch: one row per silence."""
    latest = latest_per_key(read_batches(spark, f"{path}/alarms", ALARMS), ["kafka_partition", "silent_since"],
                            ["alarm_at", "resumed_at", "withdrawn"])
    return latest.filter("not withdrawn").drop("withdrawn")


def alarms_at(spark: SparkSession, path: str, moment: datetime, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """The silences as seen at ``moment``, also when no partition has sent anything since."""
    return silences(read_spans(spark, path, seconds=seconds), seconds, F.lit(moment))
