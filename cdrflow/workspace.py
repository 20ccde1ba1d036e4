"""Where jobs put the folders they create.

Jobs that write (stores, quarantine folders, stream checkpoints, CSV exports)
create a fresh folder under the session's checkpoint directory, the shared
folder a cluster names in ``spark.checkpoint.dir``.  A local session without
that setting gets a temporary directory; a cluster session without it is an
error, because a machine-local folder would not be visible to executors.

Steps that a job writes for its own use stay there as long as a DataFrame may
read them.  A job that has written its result can have them deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Session key remembering the folder chosen when spark.checkpoint.dir is unset.
WORKSPACE_KEY = "cdrflow.workspace"
# Session key for the number of tasks that parse messages.
PARSE_TASKS_KEY = "spark.cdrflow.parseTasks"
# What materialize has written since temporary_steps began.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)
# Every folder that new_folder has named.
_made: set[str] = set()


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (Spark Connect has none)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a temporary one only for a local session without any."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORKSPACE_KEY, None)
    if root:
        return root
    sc = _context(spark)
    if sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="cdrflow-")
        sc.setCheckpointDir(root)
    spark.conf.set(WORKSPACE_KEY, root)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the checkpoint directory that no other run uses."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}cdrflow/{purpose}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether this run chose the folder, so that all in it is its own."""
    return path in _made


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table stored as <name>.parquet in a folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet under the checkpoint directory and read it back.

    This cuts the lineage (a lost executor never recomputes the upstream plan)
    and gives the planner the table's real size.  Unlike an RDD checkpoint,
    the plan runs only once.
    """
    spark = df.sparkSession
    path, steps = new_folder(spark, purpose), _steps.get()
    if steps is not None:
        steps.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def require_new(spark: SparkSession, path: str) -> None:
    """Fail if something lies at a path where results are to go, before any work is done for them."""
    files, place = _files(spark, path)
    if files.exists(place):
        raise FileExistsError(f"{path} exists; results are never written over what is there, so name a new folder")


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` writes within the block when the block ends, also after an error.

    The job must have written its result by then: a DataFrame from within the
    block may read folders that are gone after it.
    """
    steps: list[str] = []
    token = _steps.set(steps)
    try:
        yield
    finally:
        _steps.reset(token)
        for step in steps:
            files, place = _files(spark, step)
            files.delete(place, True)


def parse_tasks(spark: SparkSession) -> int | None:
    """The number of tasks that the session sets for parsing messages; without one, Spark's splits of the files decide."""
    tasks = spark.conf.get(PARSE_TASKS_KEY, None)
    return int(tasks) if tasks else None


def spread(messages: DataFrame) -> DataFrame:
    """Deal messages out to the number of tasks that the session sets.

    One task reads a Parquet row group, so messages that lie in a few large
    ones would keep most cores idle.  It costs a shuffle of the messages.
    """
    tasks = parse_tasks(messages.sparkSession)
    return messages.repartition(tasks) if tasks else messages
