"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute ``df``'s columns once per row, as a barrier for the optimizer.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter, which runs costly ones (regular expressions,
    JSON parsing) twice.  Emitting the row from a generator stops that copy:
    later filters read the finished columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
