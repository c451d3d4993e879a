"""Where jobs keep the tables and streaming checkpoints they write.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and
a lost executor never takes data with it. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The configured shared folder, the same in every session; a fresh temporary one only for local runs."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="shoplens-"))
    # Spark checkpoints into a folder of its own below the configured one, another in each session.
    return (configured or sc.getCheckpointDir().rsplit("/", 1)[0]).rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over input ``source``.

    The same job over the same input gets the same folder in every session,
    so a rerun replaces its tables and a stream resumes from its own
    checkpoint, also after a restart of the driver.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/shoplens/{job}/{tag}"
