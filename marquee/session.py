"""Session settings and the shared work folder.

Jobs write snapshots, state rows and reject tables under the folder the cluster
names in ``spark.checkpoint.dir``.  Only where that is unset (a laptop, a test)
do we fall back to a folder under the SQL warehouse and register it as the
checkpoint directory, so that ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "marquee",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (UTC, AQE on)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` if the cluster
    names one, else the session's checkpoint directory, else, in local mode only, a
    folder under the warehouse (registered as checkpoint directory)."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("on a cluster, spark.checkpoint.dir must name a folder that all nodes share")
        wh = spark.conf.get("spark.sql.warehouse.dir")
        root = wh.rstrip("/") + "/_marquee_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id of one job run."""
    ts = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{ts}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{run_id or new_run_id()}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session (for
    the Arrow UDFs).  A no-op when the session already has it, e.g. when the
    package is installed on the executors or passed with --py-files."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or sc.getConf().get("spark.marquee.shipped", "") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="marquee-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def materialize(df, folder: str, compression: str = "snappy"):
    """Write ``df`` once as Parquet to a new folder under ``folder`` and read it
    back.  Unlike an unpersisted ``checkpoint()``, the plan is computed a single
    time; the result is columnar, and its lineage starts at shared storage, so
    a lost executor costs a re-read, not a recomputation.  Rows with much text are a third smaller
    with ``compression`` zstd."""
    path = f"{folder.rstrip('/')}/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
