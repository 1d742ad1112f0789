"""Session helpers: shared working folders and default settings.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS,
object store).  A machine-local folder is created only when the setting is
absent *and* Spark runs in local mode, which is how tests and single-machine
runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.conf.get(_CHECKPOINT_KEY, None)
    return value or None


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the base folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir``; uses a fresh local folder (one per
    application) only when it is unset and the master is local.  On a cluster
    without the setting this raises, because a machine-local folder would not
    survive executor loss.
    """
    base = _configured_checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} must name a shared folder on a cluster"
            )
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="tabprep-")
        base = _LOCAL_FALLBACK[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tabprep/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
