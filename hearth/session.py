"""Session helpers: where jobs keep the files they write.

Jobs that write (tables, CSV batches, stream sinks and checkpoints) keep
them under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor and a restarted driver can see them.  Each run takes its
own fresh sub-folder, so nothing is cleared or overwritten between runs.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{shared_dir(spark)}/hearth/{job}/{stamp}_{uuid.uuid4().hex[:12]}"


def run_timestamp() -> _dt.datetime:
    """One UTC instant per run, shared by every table a job writes."""
    return _dt.datetime.now(_dt.timezone.utc)


def bound_text_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand texts to Python in batches of at most ``size`` from now on, however long they are.

    Spark's own bound is a number of rows, and 10,000 long documents don't fit into a Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
