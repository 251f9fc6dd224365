"""Session settings and the shared working folder.

Jobs that write (exports, the keyed store, streaming checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage so that any executor, including a
replacement for a lost one, can read what another wrote.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "carledger",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    and no web UI. ``shuffle_partitions`` should be sized so that one shuffle
    partition holds roughly 128-256 MB at the target scale; AQE then
    coalesces small ones.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read first, then the context's checkpoint
    folder. When neither is set and the session runs in local mode, a fresh
    folder is registered with ``setCheckpointDir``, as a test or a laptop run
    needs. On a cluster an unset folder is an error: a machine-local folder
    would not survive the loss of the machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running write jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carledger-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(_strip_scheme(root), f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in root or root.startswith("file:"):
        os.makedirs(path, exist_ok=True)
    return path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Python stages (``mapInPandas``) unpickle functions by module name, so the
    workers need the package. A zip of it is added with ``addPyFile``, which
    Spark distributes to every executor, including replacements.
    """
    import carledger
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(carledger.__file__))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # A shared store the local zip writer cannot reach: build the archive
        # on the driver; addPyFile serves it to the executors.
        folder = tempfile.mkdtemp(prefix="carledger-pkg-")
    else:
        folder = new_work_dir(spark, "package")
    archive = os.path.join(folder, "carledger.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
