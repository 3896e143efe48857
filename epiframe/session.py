"""Where jobs put the tables they write.

Jobs never write to machine-local temporary folders. Intermediate and result
tables go under the shared folder the cluster names in ``spark.checkpoint.dir``,
in a folder per Spark application, so every executor can read what another
wrote and a lost executor's work can be recomputed from there.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_NOT_NAME = re.compile(r"[^0-9A-Za-z_]")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def _app_tag(spark: SparkSession) -> str:
    return _NOT_NAME.sub("_", spark.sparkContext.applicationId)


def session_dir(spark: SparkSession, name: str) -> str:
    """A folder that stays the same for the life of this Spark application."""
    return f"{shared_root(spark)}/epiframe/{_app_tag(spark)}/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one call, so repeated calls never collide."""
    return f"{session_dir(spark, 'runs')}/{name}-{uuid.uuid4().hex[:12]}"


def session_database(spark: SparkSession, name: str) -> str:
    """A database name that is stable within this Spark application."""
    return f"{name}_{_app_tag(spark)}".lower()


def source_tag(path: str) -> str:
    """A short stable tag for an input folder, so names built from it never mix two inputs."""
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:10]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class session_conf:
    """Set SQL settings for a block and restore what was there before."""

    def __init__(self, spark: SparkSession, **settings: str):
        self.spark = spark
        self.settings = {k.replace("__", "."): v for k, v in settings.items()}
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
