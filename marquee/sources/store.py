"""A document collection kept as immutable Parquet snapshots plus an
append-only commit log.

Every commit first writes its data to a new folder, then appends one log row
naming it together with the sync cursor.  The log row is the commit point: a
failed write leaves no row, so the cursor never runs ahead of the data, and a
folder is never overwritten while someone may read it.  A commit is either a
full snapshot or a delta (documents that replace those with the same id); the
current collection is the latest full snapshot with later deltas applied, and
``compact`` folds deltas into a new snapshot.  One writer at a time is assumed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schema as S
from marquee.session import new_run_id
from marquee.sources import files

# Delta rows carry an operation: an upsert replaces the document, a delete
# removes it, and a rejected row is kept with the others but changes nothing.
OP = "_op"
UPSERT = "upsert"
DELETE = "delete"
REJECT = "reject"

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("data_path", T.StringType()),
    T.StructField("state_key", T.StringType()),
    T.StructField("state_value", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("rows", T.LongType()),
])


class CollectionStore:
    def __init__(self, spark: SparkSession, path: str, pipeline: str = "movies", key: str = "id",
                 schema: T.StructType | None = S.DOCUMENT):
        self.spark = spark
        self.path = path.rstrip("/")
        self.pipeline = pipeline
        self.key = key
        self.log_path = f"{self.path}/_commits"
        self._cache: list[Row] | None = None
        self.schema = schema

    # -- log ---------------------------------------------------------------
    def log(self) -> DataFrame:
        if not files.exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _entries(self) -> list[Row]:
        """The log in commit order.  Read once, then kept in step by this
        store's own commits (one writer at a time)."""
        if self._cache is None:
            self._cache = self.log().orderBy("seq").collect()
        return self._cache

    def last_commit(self) -> Row | None:
        entries = self._entries()
        return entries[-1] if entries else None

    def cursor(self, state_key: str = "last_modified") -> str | None:
        for e in reversed(self._entries()):
            if e["state_key"] == state_key:
                return e["state_value"]
        return None

    def _append_log(self, kind: str, data_path: str, state_key: str | None, state_value: str | None,
                    rows: int | None = None) -> int:
        last = self.last_commit()
        seq = 1 if last is None else last["seq"] + 1
        row = Row(seq=seq, run_id=data_path.rsplit("/", 1)[-1], pipeline=self.pipeline, kind=kind,
                  data_path=data_path, state_key=state_key, state_value=state_value,
                  committed_at=datetime.now(timezone.utc), rows=rows)
        self.spark.createDataFrame([tuple(row)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._entries().append(row)
        return seq

    # -- commits -----------------------------------------------------------
    def commit(self, docs: DataFrame, kind: str = "full", cursor: str | None = None,
               state_key: str = "last_modified") -> str:
        """Write ``docs`` as a new snapshot (or delta), then log it with the
        cursor and its row count (observed during the write, no second pass)."""
        data_path, rows = self.write(docs, kind)
        self.log_written(kind, data_path, rows, cursor, state_key)
        return data_path

    def log_written(self, kind: str, data_path: str, rows: int, cursor: str | None = None, state_key: str = "last_modified") -> None:
        """Commit what ``write`` has written."""
        self._append_log(kind, data_path, state_key if cursor is not None else None, cursor, rows)

    def write(self, docs: DataFrame, kind: str, beside: tuple[str, ...] = ()) -> tuple[str, int]:
        """Write the data of a commit without logging it, so that the cursor can come from what
        was written.  Columns ``beside`` the document are stored but not part of the collection.
        Returns the folder and the number of rows."""
        if kind not in ("full", "delta"):
            raise ValueError(kind)
        if kind == "delta" and OP not in docs.columns:
            docs = docs.withColumn(OP, F.lit(UPSERT))
        if self.schema is not None:
            S.enforce_layout(docs.drop(*beside, *([OP] if kind == "delta" else [])).schema, self.schema)
        data_path = f"{self.path}/{kind}-{new_run_id()}"
        obs = Observation(f"commit_{kind}")
        docs.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(data_path, compression="zstd")
        return data_path, obs.get["rows"]

    def adopt(self, path: str, cursor: str | None = None, state_key: str = "last_modified") -> None:
        """Start the store from an existing collection folder as its base
        snapshot, without copying it (the folder must not change afterwards)."""
        if self.schema is not None:
            S.enforce_layout(self.spark.read.parquet(path).schema, self.schema)
        self._append_log("full", path, state_key if cursor is not None else None, cursor)

    def apply_changes(self, changes: DataFrame, cursor: str | None = None, compact_every: int | None = None,
                      state_key: str = "last_modified") -> str:
        """Commit ``changes`` (documents, optionally with ``_op`` = 'delete') as a
        delta: the write is proportional to the changes, not the collection.
        ``compact`` is a job of its own, unless ``compact_every`` asks for it after so many
        deltas."""
        path = self.commit(changes, "delta", cursor, state_key)
        if compact_every and self.deltas_since_full() >= compact_every:
            path = self.compact()
        return path

    def rows(self) -> int | None:
        """Rows of the current collection when it is a single full snapshot."""
        last = next((e for e in reversed(self._entries()) if e["kind"] in ("full", "delta")), None)
        return last["rows"] if last is not None and last["kind"] == "full" else None

    def commit_state(self, cursor: str, state_key: str = "last_modified") -> None:
        """Log a cursor without new data (a pass that selected nothing)."""
        last = self.last_commit()
        self._append_log("state", last["data_path"] if last else "", state_key, cursor)

    # -- reads -------------------------------------------------------------
    def current(self, schema: T.StructType = S.DOCUMENT) -> DataFrame:
        """The collection now: the latest full snapshot with later deltas
        applied.  Deltas are resolved among themselves first (the newest row per
        key wins), then the base keeps only keys no delta touches; the delta
        keys are the small side of that anti join."""
        entries = [e for e in self._entries() if e["kind"] in ("full", "delta")]
        if not entries:
            return self.spark.createDataFrame([], schema)
        fulls = [i for i, e in enumerate(entries) if e["kind"] == "full"]
        start = fulls[-1] if fulls else None
        base = self.spark.read.schema(schema).parquet(entries[start]["data_path"]) if start is not None else None
        deltas = entries[(start + 1) if start is not None else 0:]
        if not deltas:
            return base
        delta_schema = T.StructType(schema.fields + [T.StructField(OP, T.StringType())])
        parts = None
        for e in deltas:
            part = (self.spark.read.schema(delta_schema).parquet(e["data_path"])
                    .where(F.col(OP) != F.lit(REJECT)).withColumn("__seq", F.lit(e["seq"])))
            parts = part if parts is None else parts.unionByName(part)
        if len(deltas) > 1:
            w = Window.partitionBy(self.key).orderBy(F.desc("__seq"))
            parts = parts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
        live = parts.where(F.col(OP) == F.lit(UPSERT)).drop(OP, "__seq")
        if base is None:
            return live
        return base.join(parts.select(self.key), self.key, "left_anti").unionByName(live)

    def deltas_since_full(self) -> int:
        n = 0
        for e in reversed(self._entries()):
            if e["kind"] == "full":
                break
            if e["kind"] == "delta":
                n += 1
        return n

    def compact(self) -> str:
        """Fold the deltas into a new full snapshot (keeps the last cursor)."""
        return self.commit(self.current(), "full", self.cursor())
