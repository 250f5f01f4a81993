"""Broadcasting behind a check of the size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side of a join is sent to every task while its rows take up to so many characters as text.
BROADCAST_CHARS = 50_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting when its measured size allows; larger sides are shuffled.

    Reads ``df`` once, so it should be cheap to compute or checkpointed.
    """
    size = df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_CHARS else df
