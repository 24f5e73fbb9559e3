"""A search index that grows by segments.

Changed documents get postings of their own in a new segment, which also lists the ids that it
replaces and by how much it changes the statistics.  So an upsert writes as much as changed,
whatever the size of the index.  A segment that has grown as large as those before it is merged
with them, which keeps their number at the logarithm of the upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import postings as PO
from marquee.operators.search import SearchIndex
from marquee.plans.search import write_postings
from marquee.session import materialize, new_run_id
from marquee.sources import files

SEGMENT = "first bigint, last bigint, folder string, postings bigint"
POSTINGS = "field string, term string, id string, elem int, tf int, dl int"


def _summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in keys])


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` with packed ids: most of what a shuffled posting takes is its id."""
    return rows.withColumn("id", C.pack_id(F.col("id")))


class SegmentedIndex:
    """``base``, an index that stays as it is, and the segments under ``path``.  One writer at
    a time is assumed."""

    def __init__(self, base: SearchIndex, path: str):
        self.base, self.path, self.spark = base, path.rstrip("/"), base.postings.sparkSession

    def segments(self) -> list[Row]:
        """The segments in order, without those that a later one has merged."""
        if not files.exists(self.spark, f"{self.path}/_log"):
            return []
        live: list[Row] = []
        for s in sorted(self.spark.read.schema(SEGMENT).parquet(f"{self.path}/_log").collect(), key=lambda s: (s["first"], -s["last"])):
            if not live or s["last"] > live[-1]["last"]:
                live.append(s)
        return live

    def _read(self, segments: list[Row], table: str) -> list[DataFrame]:
        return [self.spark.read.parquet(f"{s['folder']}/{table}").withColumn("at", F.lit(s["last"])) for s in segments]

    def _read_postings(self, folder: str) -> DataFrame:  # without any, there is no file to tell the schema
        return self.spark.read.schema(POSTINGS).parquet(f"{folder}/postings").select(*PO.POSTING_COLUMNS)

    def _postings(self, segments: list[Row], base: DataFrame | None) -> DataFrame:
        """The postings that no later segment replaces."""
        parts = [self._read_postings(s["folder"]).withColumn("at", F.lit(s["last"])) for s in segments]
        every = reduce(DataFrame.union, parts if base is None else [base.select(*PO.POSTING_COLUMNS, F.lit(0).alias("at")), *parts])
        if not segments:
            return every.drop("at")
        replaced = _packed(reduce(DataFrame.union, self._read(segments, "replaced"))).groupBy("id").agg(F.max("at").alias("since"))
        live = _packed(every).join(replaced, "id", "left").where("since IS NULL OR at >= since")
        return live.withColumn("id", C.unpack_id(F.col("id"))).select(*PO.POSTING_COLUMNS)

    def index(self) -> SearchIndex:
        """The whole index now.  The dictionary for fuzzy search is left to be built from its
        terms."""
        segments = self.segments()
        terms = [self.base.term_stats, *[c.drop("at") for c in self._read(segments, "terms")]]
        totals = self.base.field_stats.select("field", "n_docs", F.round(F.col("avg_dl") * F.col("n_docs")).cast("bigint").alias("length"))
        fields = _summed(reduce(DataFrame.unionByName, [totals, *[c.drop("at") for c in self._read(segments, "fields")]]), ["field"])
        return SearchIndex(self._postings(segments, self.base.postings),
                           _summed(reduce(DataFrame.unionByName, terms), ["field", "term"]).where("df > 0"),
                           fields.where("n_docs > 0").select("field", "n_docs", (F.col("length") / F.col("n_docs")).alias("avg_dl")))

    def _commit(self, folder: str, first: int, last: int) -> None:
        n = self._read_postings(folder).count()
        self.spark.createDataFrame([(first, last, folder, n)], SEGMENT).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")

    def upsert(self, docs: DataFrame, deleted: DataFrame | None = None) -> None:
        """Replace or add ``docs``, and drop the documents whose ``id`` is in ``deleted``."""
        segments, before, folder = self.segments(), self.index(), f"{self.path}/{new_run_id()}"
        ids = docs.select("id") if deleted is None else docs.select("id").union(deleted.select("id"))
        ids.distinct().write.parquet(f"{folder}/replaced")
        write_postings(docs, folder)
        new = self._read_postings(folder)
        replaced = self.spark.read.parquet(f"{folder}/replaced")
        gone = materialize(_packed(before.postings).join(_packed(replaced), "id", "left_semi"), f"{folder}/gone", "zstd")
        for table, counts, keys in (("terms", PO.term_stats, ["field", "term"]), ("fields", PO.field_totals, ["field"])):
            less = counts(gone)
            less = less.select(*keys, *[(-F.col(c)).alias(c) for c in less.columns if c not in keys])
            _summed(counts(new).unionByName(less), keys).write.parquet(f"{folder}/{table}")
        at = segments[-1]["last"] + 1 if segments else 1
        self._commit(folder, at, at)
        self._merge()

    def _merge(self) -> None:
        """Merge the last segments as long as the one before is no larger than they are."""
        segments = self.segments()
        k, size = len(segments) - 1, segments[-1]["postings"]
        while k and segments[k - 1]["postings"] <= size:
            k -= 1
            size += segments[k]["postings"]
        tail = segments[k:]
        if len(tail) == 1:
            return
        folder = f"{self.path}/{new_run_id()}"
        self._postings(tail, None).sortWithinPartitions("field", "term").write.partitionBy("field").parquet(f"{folder}/postings")
        reduce(DataFrame.union, self._read(tail, "replaced")).select("id").distinct().write.parquet(f"{folder}/replaced")
        for table, keys in (("terms", ["field", "term"]), ("fields", ["field"])):
            _summed(reduce(DataFrame.unionByName, self._read(tail, table)).drop("at"), keys).write.parquet(f"{folder}/{table}")
        self._commit(folder, tail[0]["first"], tail[-1]["last"])
