"""First row and top rows per key under a total order.

Both use ``row_number`` filtered to a constant bound, which Catalyst turns into a
``WindowGroupLimit``: each map task keeps only its best rows per key before the
shuffle, so a key holding a large share of the rows reaches the reducer already cut
to a handful of rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rank"


def _cols(keys: Sequence) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def first_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first under ``order``.

    ``order`` must be total for results to be repeatable; callers add tie-breaks.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def top_per_key(df: DataFrame, keys: Sequence, order: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """Up to ``n`` rows per key with their 1-based rank under ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
