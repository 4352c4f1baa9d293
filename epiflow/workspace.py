"""Where jobs write tables, checkpoints and exports.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor can reach the output and a lost executor never takes
results with it. Nothing here deletes anything.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "epiflow"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's tables, so a rerun writes to the same place."""
    return "/".join([shared_root(spark), PACKAGE_FOLDER, *parts])


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run of a job (exports, stream checkpoints)."""
    return job_folder(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def folder_key(path: str) -> str:
    """A readable folder name for ``path`` that no other path has."""
    key = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in path.strip("/"))[-60:]
    return f"{key}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def local_path(path: str) -> str:
    """Filesystem path of a ``file:`` URI, for code that writes files with Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
