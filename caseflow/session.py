"""Session settings the jobs rely on, and the shared working folder.

caseflow computes every calendar value in UTC, so jobs pin the session time
zone to UTC before they parse or bucket times.  Jobs that write tables or cut
lineage use the cluster's shared checkpoint folder (``spark.checkpoint.dir``);
only a local session without one gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Working folder of a local-mode session that has no checkpoint folder configured.
LOCAL_WORK_DIR = os.path.join(tempfile.gettempdir(), "caseflow-work")


def use_utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured.  A local-mode session without one gets
    a new folder of its own, which is what tests and single-machine runs use.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "caseflow writes its tables and checkpoints there"
        )
    os.makedirs(LOCAL_WORK_DIR, exist_ok=True)
    sc.setCheckpointDir(LOCAL_WORK_DIR)
    return sc.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder itself (Spark checkpoints into a per-application subfolder of it).

    Artefacts meant to outlive one application, such as trained models, go here.
    """
    return checkpoint_dir(spark).rsplit("/", 1)[0]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/caseflow/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "caseflow") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", os.environ.get("CASEFLOW_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where one derived table feeds several branches of a report, so the
    branches do not each recompute it, and a lost executor recovers from the
    checkpoint files rather than from the full lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
