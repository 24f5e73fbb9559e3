"""Approximate aggregates with bounded memory.

Distinct counts use the DataSketches HLL sketches built into Spark
(``hll_sketch_agg``): each task folds its rows into a fixed-size sketch and only
sketches are shuffled.  Heavy hitters use per-partition counting with a
threshold: a partition of n_p documents keeps only keys counted at least
n_p * eps times in it, so it ships at most (items / documents) / eps keys,
every estimate undercounts by less than eps * N in total, and no key with
fewer than eps * N documents can reach the report threshold.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import ship_package

# lgConfigK 16: relative standard error about 0.4 %, 64 KiB per sketch; small
# sets stay in the sketch's exact list/set modes.
HLL_LG_K = 16


def approx_distinct(df: DataFrame, group: str, value: str, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    return (df.where(F.col(value).isNotNull()).groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(name)))


_COUNTS = T.StructType([T.StructField("key", T.StringType()), T.StructField("n", T.LongType()),
                        T.StructField("docs", T.LongType())])


def _pruned_counts(eps: float):
    """Per partition: document counts of each key (a key counts once per
    document), keeping only keys counted at least eps * n_p times, plus one row
    carrying n_p."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        docs = 0
        totals = pd.Series(dtype="int64")
        for b in batches:
            docs += len(b)
            pairs = pd.DataFrame({"doc": range(len(b)), "key": b["keys"]}).explode("key").dropna()
            counts = pairs.drop_duplicates().groupby("key").size()
            totals = totals.add(counts, fill_value=0)
        kept = totals[totals >= eps * docs]
        out = pd.DataFrame({"key": kept.index.astype(str), "n": kept.values.astype("int64"), "docs": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "n": [0], "docs": [docs]})], ignore_index=True)
    return run


def heavy_hitters(docs: DataFrame, keys_col: str, eps: float = 0.001) -> DataFrame:
    """(key, est) for keys in at least ~2*eps of the documents.

    Guarantees for N documents and exact document counts c(k): every key with
    c >= 2 eps N is reported, none with c < eps N is, and |est - c| < eps N."""
    ship_package(docs.sparkSession)
    partial = docs.select(F.col(keys_col).alias("keys")).mapInPandas(_pruned_counts(eps), _COUNTS)
    total = partial.groupBy().agg(F.sum("docs").alias("N"), F.lit(1).alias("__one"))
    est = (partial.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("n").alias("est"))
           .withColumn("__one", F.lit(1)))
    # The totals are a single row, so this equi-join on a constant is a broadcast.
    return (est.join(F.broadcast(total), "__one")
            .where(F.col("est") >= F.lit(eps) * F.col("N")).select("key", "est"))
