"""Where jobs put the tables, models and streaming checkpoints they write.

Output goes under the shared folder the cluster names in ``spark.checkpoint.dir``
unless the caller passes a folder.  Each run gets its own new sub-folder, so a
job never overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass an explicit output folder"
        )
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, unused folder path for one run of ``job``."""
    root = base.rstrip("/") if base else f"{shared_dir(spark)}/reelstats"
    return f"{root}/{job}/{uuid.uuid4().hex}"
