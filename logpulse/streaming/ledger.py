"""Per-batch ledgers written by ``foreachBatch`` and read back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logpulse.session import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Overwrite ``{path}/batch_id={batch_id}`` with ``df``: idempotent per batch."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every batch folder under ``path``; ``batch_id`` comes from the folder name.

    ``schema`` lists the stored columns; ``batch_id`` is added as a long.  An
    absent ledger reads as empty.
    """
    full = StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest_per_key(ledger: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values each key had in its latest batch (cumulative-update ledgers)."""
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return ledger.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
