"""Session helpers: scratch space that survives executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a shared file system);
    only a local-mode session without the setting gets a private temporary
    folder, which is what tests use.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "staging tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="tidepool-")
    # The setting itself cannot change in a running session; the context's
    # checkpoint folder can, and later calls find it there.
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's tables."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ship_python_code() -> None:
    """Make this package's Python functions travel with the tasks that use
    them (pickled by value), so executors need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["tidepool"])


def materialize(df, path: str):
    """Write ``df`` as Parquet at ``path`` (in the shared checkpoint area)
    and return it read back: lineage is cut, later actions read the
    columnar copy, and a lost executor cannot force recomputation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
