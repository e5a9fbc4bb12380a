"""Where jobs put the tables they write.

A cluster names one shared, reliable folder in ``spark.checkpoint.dir``.  Jobs
write their tables and cut long lineages under it, never under a folder local
to one machine, so that a lost executor or a restarted driver finds the data
again.  Each run of a job gets its own subfolder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session.

    ``SparkContext.setCheckpointDir`` and the ``spark.checkpoint.dir`` setting
    both count; the first one found wins.  A session in local mode runs on
    one machine, so when neither is set a fresh local folder is taken and
    set as its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landbook-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/landbook/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise be evaluated twice and must give the
    same rows both times, or where a long iterative lineage must be cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
