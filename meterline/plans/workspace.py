"""Where jobs keep their outputs, checkpoints and intermediate tables.

Jobs write below the folder the cluster names in ``spark.checkpoint.dir``,
which is shared by every executor, so a lost executor's work can be redone
from files any other executor can read.  The setting is read from the
session; only a local session without it gets a fresh temporary folder of
its own (as in tests).  Every run takes a new, uniquely named subfolder, so
no job ever removes a folder it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a temporary folder
    is created and set as the checkpoint folder.  On a cluster an unset
    folder is an error, because a machine-local folder would not be visible
    to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="meterline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return f"{shared_root(spark)}/meterline/{name}-{uuid.uuid4().hex}"


def fresh_table(name: str) -> str:
    """A new, unused name for a catalog table of one run of a job."""
    return f"{name}_{uuid.uuid4().hex}"


def fresh_jdbc_url(name: str) -> str:
    """An in-process Derby database, unique to this call.

    Derby ships with Spark and needs no server; the database lives in the
    JVM that opens it, so this only suits local sessions.  Production jobs
    pass their own database URL instead.
    """
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex};create=true"


DERBY_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
