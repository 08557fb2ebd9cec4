"""Where jobs keep their outputs.

Jobs that publish tables or cut lineage write under the shared folder that
the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder. Callers may also pass explicit paths.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Where neither is set, a session that runs in one local process gets a
    temporary folder; a cluster gets an error, as its executors share none.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/ordermill/{name}/{stamp}-{uuid.uuid4().hex[:8]}"
