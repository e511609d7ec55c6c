"""Session helpers: the shared work folder and lineage cuts.

Jobs that write tables (typed sources, the modelling table, saved models,
stream output) place them under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster is shared storage visible to
every executor. A folder is only invented when the setting is missing and
the session runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        # getCheckpointDir adds a per-application subfolder; the configured
        # root is the stable place for tables that must survive restarts.
        return configured or os.path.dirname(current.rstrip("/"))
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so that written tables survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="churnscope-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job``'s output under the checkpoint root.

    ``parts`` (typically the input folder) are hashed into the name so that
    rerunning the same job on the same input overwrites the same folder.
    """
    root = checkpoint_root(spark).rstrip("/")
    tag = hashlib.sha1("|".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{root}/churnscope/{job}/{tag}"


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file matching ``pattern`` exists in the store that the path names.

    Any other trouble, such as a store that cannot be read, is raised.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame reading it.

    Used between iterations of fitted stages so plans stay short and a lost
    executor recomputes from the checkpoint rather than from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
