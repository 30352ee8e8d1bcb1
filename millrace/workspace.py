"""Where jobs keep checkpoints, sinks and landed tables.

Every streaming job needs a checkpoint folder that all executors and the driver can reach,
and jobs that land tables need a shared output folder. Both live under the cluster's
``spark.checkpoint.dir``. When that is unset and Spark runs in local mode (tests, a laptop),
a fresh folder is made once per SparkContext; on a cluster an unset directory is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; streaming jobs need a shared folder for "
            "checkpoints and outputs"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="millrace-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return sc.getCheckpointDir() or _LOCAL_ROOTS[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: ``<root>/<job>/<run id>``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"
