"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector.  Instead of sorting the scores, each pass
counts them in bins; the bin that holds a query's kth score is cut into finer bins by the
next pass, until few scores lie at or above its lower edge.  A last pass keeps only those
scores and breaks ties by vector id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ship_package

BLOCK_QUERIES = 4096
BINS = 512
SCORES = 1 << 21


def quantized(vectors: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """Whole-number vectors (``vec_id``, ``vector``): each component x becomes
    floor(``scale`` * x).  Vectors that are null or hold null or non-finite components,
    and vectors without id, are left out."""
    usable = (f"vec_id IS NOT NULL AND {column} IS NOT NULL AND forall({column}, x -> x IS NOT NULL AND NOT isnan(x) "
              "AND abs(CAST(x AS double)) < double('Infinity'))")
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        column, lambda x: F.floor(F.lit(scale).cast("double") * x.cast("double")).cast("long")).alias("vector"))


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Parts (vector ids, scores by query and vector, which of them count)."""
    exact = np.abs(queries).max(initial=0)
    for batch in batches:
        names = batch["vec_id"].to_numpy()
        table = batch["vector"].flatten().to_numpy().reshape(len(names), queries.shape[1])
        step = max(1, SCORES // max(1, len(ids)))
        for a in range(0, len(names), step):
            part = table[a:a + step]
            if float(exact) * np.abs(part).max(initial=0) * queries.shape[1] < 2 ** 53:  # doubles are exact
                scores = (queries.astype(np.float64) @ part.T.astype(np.float64)).astype(np.int64)
            else:
                scores = queries @ part.T
            yield names[a:a + step], scores, ids[:, None] != names[a:a + step]


def _histogram(ids, queries, low, width):
    """Counts of scores by bin; what lies above the bins is counted in the last one."""
    def run(batches):
        counts = np.zeros((len(ids), BINS + 1), np.int64)
        for _, scores, other in _scores(batches, ids, queries):
            bins = np.clip((scores - low[:, None]) // width[:, None], -1, BINS)
            keep = other & (bins >= 0)
            flat = bins + np.arange(len(ids))[:, None] * (BINS + 1)
            counts += np.bincount(flat[keep], minlength=counts.size).reshape(counts.shape)
        query, at = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(at), pa.array(counts[query, at])], ["query", "bin", "n"])
    return run


def _keep(ids, queries, least, k):
    """Scores at or above each query's bound, at most the k best of a part (the rest
    cannot be among the k best of all)."""
    def run(batches):
        for names, scores, other in _scores(batches, ids, queries):
            query, at = np.nonzero(other & (scores >= least[:, None]))
            score, name = scores[query, at], names[at]
            order = np.lexsort((name, -score, query))
            query, score, name = query[order], score[order], name[order]
            new = np.flatnonzero(np.diff(query, prepend=-1))
            rank = np.arange(len(query)) - np.repeat(new, np.diff(np.append(new, len(query))))
            best = rank < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[query[best]]), pa.array(name[best]), pa.array(score[best])],
                                             ["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, block: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` highest integer inner products of each query (all, if fewer): ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; ties go to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers), as ``quantized`` gives them.
    A query is not compared with rows of its own id, nor with vectors of another length.
    A query id that repeats counts once, with its smallest vector; a vector row that
    repeats is a candidate each time.  Queries are sent to the tasks in blocks of about
    ``block``; the vectors are read where they are and never shuffled."""
    spark = vectors.sparkSession
    ship_package(spark)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size, n in queries.groupBy("size").count().orderBy("size").collect():
        blocks = -(-n // block)
        same = vectors.where(F.size("vector") == size)
        most = same.select(F.array_max(F.transform("vector", lambda x: F.abs(x))).alias("m")).agg(F.max("m")).first()[0] or 0
        for b in range(blocks):
            rows = sorted(queries.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b))
                          .select("vec_id", "vector").collect())
            ids = np.array([r[0] for r in rows], np.int64)
            table = np.array([r[1] for r in rows], np.int64).reshape(len(rows), size)
            low = -np.abs(table).sum(axis=1) * most
            width = (-2 * low) // BINS + 1
            above = np.zeros(len(ids), np.int64)  # scores over the bins looked at
            while True:
                counts = np.zeros((len(ids), BINS + 1), np.int64)
                for query, at, c in (same.mapInArrow(_histogram(ids, table, low, width), "query long, bin long, n long")
                                     .groupBy("query", "bin").agg(F.sum("n")).collect()):
                    counts[query, at] = c
                down = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
                kth = np.where(down[:, 0] >= k, (down >= k).sum(axis=1) - 1, 0)
                above = np.take_along_axis(down, kth[:, None], axis=1)[:, 0]
                low = low + kth * width
                if ((above <= 8 * k) | (width == 1)).all():
                    break
                width = np.maximum(width // BINS + (width % BINS > 0), 1)
            found = found.union(same.mapInArrow(_keep(ids, table, low, k), found.schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
