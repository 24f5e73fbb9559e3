"""Keep the document collection in step with changes of people, genres, links and deleted
films, which leave no trace in the films' own ``modified``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes as CH
from marquee.operators import documents as D
from marquee.operators import history as H
from marquee.session import materialize, new_run_id, run_folder
from marquee.sources.store import DELETE, OP, UPSERT, CollectionStore
from marquee.sources.tables import Catalog, read_catalog, read_catalogue_changes, read_updates, table_path

STATE_KEY = "last_change_id"


def apply_changes(catalog: Catalog, log: DataFrame, store: CollectionStore, folder: str) -> DataFrame:
    """Bring the collection in ``store`` up to the end of ``log``, and save how far it got.

    ``catalog`` is the catalogue as it was dumped, before any change of the log.  Only films
    that new log rows touch are rebuilt; their documents and the deletions are committed as
    one delta, together with the last ``change_id``.  A pass that fails leaves both as they
    were, and one without new rows writes nothing.  Rejected log rows and films go to a new
    folder under ``folder``."""
    done = int(store.cursor(STATE_KEY) or 0)
    last = log.agg(F.max("change_id")).first()[0]
    if last is None or last <= done:
        return store.current()
    folder = f"{folder}/{new_run_id()}"
    accepted, rejected = CH.split_log(log)
    rejected.where(F.col("change_id") > done).write.parquet(f"{folder}/rejected_changes")
    new = accepted.where(F.col("change_id") > done)
    before = CH.replay(catalog, accepted.where(F.col("change_id") <= done)) if done else catalog
    after = CH.replay(catalog, accepted)
    touched = materialize(CH.touched_films(before, new), folder)
    staged = materialize(D.judged_documents(D.stage_films(after, after.film_work.join(touched, "id", "left_semi"))), folder)
    D.rejects(staged).write.parquet(f"{folder}/rejects")
    documents = D.accepted(staged).withColumn(OP, F.lit(UPSERT))
    gone = CH.deleted_films(new).withColumn(OP, F.lit(DELETE))
    store.apply_changes(documents.unionByName(gone, allowMissingColumns=True), str(last), state_key=STATE_KEY)
    return store.current()


def apply_catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """The stored collection after the whole change log."""
    folder = run_folder(spark, "apply_catalogue_changes")
    store = CollectionStore(spark, f"{folder}/collection")
    store.adopt(table_path(root, "movies_index"))
    return apply_changes(read_catalog(spark, root), read_catalogue_changes(spark, root), store, folder)


def build_document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each film's document over the change exports and the change log, so that
    ``history.as_of`` restores the index of any moment.  The history and the log rows that can't be
    applied are written to the run's folder."""
    folder = run_folder(spark, "build_document_history")
    accepted, rejected = CH.split_log(read_catalogue_changes(spark, root))
    rejected.write.parquet(f"{folder}/rejected_changes")
    history = H.document_history(read_catalog(spark, root), read_updates(spark, root), accepted)
    return materialize(history, f"{folder}/history")
