"""Pick one record per key by an explicit position column.

"First" and "last" are decided by data (a feed position, an item id), never by
row order.  The pick is an aggregate of ``struct(position, fields...)``, so it
runs as a partial (map-side) aggregation: a hot key is reduced in every task
before anything is shuffled, and no group is ever held whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], position: Sequence[str], agg, extra=()) -> DataFrame:
    keys = list(keys)
    position = list(position)
    fields = position + [c for c in df.columns if c not in keys and c not in position]
    picked = df.groupBy(*keys).agg(
        agg(F.struct(*[F.col(c) for c in fields])).alias("_pick"), *extra
    )
    extra_cols = [c for c in picked.columns if c not in keys and c != "_pick"]
    return picked.select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in fields], *extra_cols
    )


def latest_by(df: DataFrame, keys: Sequence[str], position: Sequence[str] | str, *extra) -> DataFrame:
    """The row with the highest ``position`` for each ``keys`` (all other columns kept).

    Rows tied on the full position must be identical copies.  ``extra`` are
    further aggregate columns computed over the same groups.
    """
    position = [position] if isinstance(position, str) else list(position)
    return _pick(df, keys, position, F.max, extra)


def first_by(df: DataFrame, keys: Sequence[str], position: Sequence[str] | str, *extra) -> DataFrame:
    """The row with the lowest ``position`` for each ``keys`` (all other columns kept)."""
    position = [position] if isinstance(position, str) else list(position)
    return _pick(df, keys, position, F.min, extra)
