"""Where jobs keep intermediate state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep their
    working tables here, so executors anywhere in the cluster can read them
    and a lost executor costs a recomputation of one stage, not of the job.
    On a cluster the setting is required; a single-machine ``local`` session
    without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtally-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = sc.getCheckpointDir()
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the shared folder."""
    return posixpath.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def python_workers_import_logtally(spark: SparkSession) -> None:
    """Let Python workers started from now on import this package from where it lives.

    Operators that run Python on executors (Arrow batch functions) need the
    package on the workers' path.  Installing it on the cluster or shipping it
    with ``--py-files`` does that; this adds the package's folder to the
    environment Spark hands to new Python workers, which suffices when that
    folder is visible to the executors (single machine or shared mount).
    """
    import logtally

    root = os.path.dirname(os.path.dirname(os.path.abspath(logtally.__file__)))
    try:
        env = spark.sparkContext.environment
    except Exception:  # sessions without a local SparkContext ship code their own way
        return
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, root])
