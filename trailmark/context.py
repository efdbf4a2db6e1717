"""Where jobs keep the files and tables they make.

Every job that writes (landed files, session tables, document collections, stream checkpoints)
writes below the cluster's checkpoint folder, which on a cluster is shared storage. The folder is
read from the session; only a local session without one gets a folder under its warehouse folder.
Each run takes a fresh sub-folder and fresh table names, so concurrent or repeated runs never
collide and nothing has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, taken from the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def with_exact_names(spark: SparkSession) -> SparkSession:
    """A session with the same settings in which columns whose names differ only in case are different columns.

    Names are resolved when a query is planned, so a setting changed for a while would not do."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table(name: str) -> str:
    """A table name that no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
