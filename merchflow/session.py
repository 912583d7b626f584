"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a private one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared, fault-tolerant folder and is used
    as is; without the setting a cluster session fails here.  A local session without it
    (tests, a laptop) gets a fresh folder.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not current:
        current = sc.getCheckpointDir()
        if not current:
            if sc.master.split("[")[0] != "local":
                raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="merchflow-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions the session uses for shuffles (sized by the cluster owner)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def local_session(cores: int = 8, shuffle: int = 8, app: str = "merchflow") -> SparkSession:
    """A local session for tests and single-machine runs: UI off, AQE on, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run pandas functions on executors need the package there.  A zip of it is
    distributed with ``addPyFile``, as ``--py-files`` would; clusters that install the
    package on every executor set ``merchflow.shipPackage`` to ``false``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or spark.conf.get("merchflow.shipPackage", "true").lower() == "false":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="merchflow-pkg-"), "merchflow.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("merchflow", os.path.relpath(full, root)))
    sc.addPyFile(out)
    _SHIPPED.add(app)
