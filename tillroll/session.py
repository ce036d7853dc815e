"""Session construction and shared output folders.

Jobs that write tables (clean rows, saved results, catalog snapshots,
stream checkpoints) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, in a fresh sub-folder per run, so a run never
writes over what it reads and a lost executor can always re-read them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive execution re-plans joins at run time: it turns a join into a
    broadcast only when the measured side is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed
    partitions (for example the shared walk-in customer account) otherwise.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode (tests,
    a laptop), a private temporary folder is created and registered as the
    checkpoint folder. On a cluster the setting is required, because a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of the job called ``label``."""
    return f"{checkpoint_root(spark)}/tillroll/{label}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Functions passed to ``mapInPandas``/``applyInPandas`` are normally
    pickled by reference, which needs this package importable on every
    executor; by value they travel with the task instead.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
