"""Keyed merges of documents into a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Insert or wholly replace by ``key``: rows of ``target`` whose key gets no
    change, plus the changes.  Nothing is deleted.  Replaying the same changes
    gives the same rows."""
    keep = target.join(changes.select(key), key, "left_anti")
    return keep.unionByName(changes.select(*target.columns))


def latest_per_key(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (nulls never win)."""
    cols = [c for c in rows.columns]
    packed = rows.select(key, F.struct(*cols).alias("__row"), order.alias("__order"))
    agg = (packed.where(F.col("__order").isNotNull())
           .groupBy(key).agg(F.max_by("__row", "__order").alias("__row")))
    return agg.select(*[F.col("__row")[c].alias(c) for c in cols])
