"""Session set-up and the shared work folder.

Every job runs with the session time zone set to UTC, so that windows,
epoch conversions and text labels are the same on every machine.

Jobs that write intermediate tables, checkpoints or outputs put them under
the folder named by ``spark.checkpoint.dir``.  On a cluster this must be a
shared file system (HDFS, object store); it is read from the session.  Only
a local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "countwise",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, also on a session made elsewhere."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOTS: dict[int, str] = {}


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session with neither gets a new folder, which is then also
    used by ``DataFrame.checkpoint``.  A cluster session without the setting
    is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not root and id(sc) not in _LOCAL_ROOTS:
        root = sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(_join(root, "rdd"))
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running countwise jobs")
    root = _LOCAL_ROOTS.get(id(sc))
    if root is None:
        root = tempfile.mkdtemp(prefix="countwise-")
        _LOCAL_ROOTS[id(sc)] = root
        sc.setCheckpointDir(_join(root, "rdd"))
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return _join(checkpoint_root(spark), "countwise", f"{job}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and URIs alike."""
    return _join(base, *parts)
