"""Session helpers: sensible defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: The JVM interprets methods of more than 8000 bytes for good.  Cleaning many columns
#: at once gives such methods; under this limit Spark splits them up instead.
SMALL_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(master: str = "local[*]", app_name: str = "cadastra",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create or reuse a session tuned for these jobs.

    Adaptive execution stays on so Spark coalesces small shuffle outputs and
    splits skewed partitions (one commune may hold a tenth of all sales).
    The web UI is off: batch jobs need no server.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "32m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Without the UI nobody reads the plans of past queries; keep few of them.
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.ui.retainedJobs", "20")
        .config("spark.ui.retainedStages", "20")
        .config("spark.sql.ansi.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage intermediate tables write below this
    folder so that every executor sees the files and a lost executor does not
    lose them.  On a cluster the setting must be given; only a local session
    without it gets a fresh temporary folder.  The folder is also made the
    context's checkpoint folder, so ``DataFrame.checkpoint()`` writes there.
    """
    found = spark.conf.get(CHECKPOINT_KEY, None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not found and context_dir:
        return context_dir.rstrip("/")
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; give the cluster's shared "
                "folder")
        found = tempfile.mkdtemp(prefix="cadastra-")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused path below the shared folder for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run a block with other session settings, then put the earlier ones back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def staged(frame: DataFrame, label: str, shuffle_tasks: int | None = None) -> DataFrame:
    """Write a frame to the shared folder as Parquet and read it back.

    The plan behind it ends there, so later steps read only the columns they need
    and survive the loss of an executor without repeating what came before.  Its
    joins and groupings use ``shuffle_tasks`` tasks (default: the session's number).
    """
    path = new_work_path(frame.sparkSession, label)
    tasks = {"spark.sql.shuffle.partitions": str(shuffle_tasks)} if shuffle_tasks else {}
    with settings(frame.sparkSession, SMALL_METHODS | tasks):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
