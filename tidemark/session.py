"""Session helpers: a tuned local session for command-line runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """Session with AQE, UTC time and Arrow enabled; the web UI stays off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # split small landed files by row group so that parsing uses every core
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is (and must be
    set); the private fallback is only for local sessions such as tests.
    """
    used = spark.sparkContext.getCheckpointDir()
    if used:  # setting it again would nest another folder in it
        return used
    d = checkpoint_dir(spark)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder: streams and checkpoints need it on a cluster")
        d = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, for written intermediate tables and stream state."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared work folder, by column: each later reader takes only the columns it needs."""
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Grouped pandas functions refer to helpers of this package; on a cluster the package is
    normally installed on executors or passed with ``--py-files``.  When workers cannot be
    assumed to have it, a zip of the package is added with ``addPyFile``.
    """
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    with _SHIPPING:  # models are fitted in several threads
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="tidemark-pkg-")
        archive = shutil.make_archive(os.path.join(out_dir, "tidemark"), "zip", os.path.dirname(pkg_dir), "tidemark")
        sc.addPyFile(archive)
        _SHIPPED.add(key)
