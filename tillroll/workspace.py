"""Scratch space on shared storage, so that intermediate results survive executor loss.

Each process creates its own directory under ``spark.checkpoint.dir`` and removes it on exit.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll import files

_run_folders: dict[str, str] = {}
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def _register_exit_handler(cleanup: Callable[[], object]) -> None:
    @atexit.register
    def try_cleanup():
        with suppress(
            OSError, Py4JError, PySparkException
        ):  # The JVM may already have shut down.
            cleanup()


def register_scratch_cleanup(cleanup: Callable[[], object]) -> None:
    """Run ``cleanup`` when the active scratch scope ends, or at process exit if there is none."""
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    else:
        _register_exit_handler(cleanup)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        run_dir = files.child(checkpoint_dir, f"tillroll-{uuid.uuid4().hex}")
        fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
        fs.mkdirs(hadoop_path)
        _register_exit_handler(lambda: fs.delete(hadoop_path, True))
        _run_folders[checkpoint_dir] = run_dir
    return _run_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this process's own folder under ``spark.checkpoint.dir``."""
    path = files.child(_get_run_folder(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")
    if scope := _scratch_scope.get():
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch directories and catalog tables created inside the block when it exits.

    Results that depend on them must be written or collected before then.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    Unlike caching, this truncates the lineage, survives executor loss and allows column pruning
    on each read. The table is read in ``read_session``, which defaults to the session of ``rows``.
    """
    spark = read_session or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, read_session: SparkSession | None = None, /, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    materialized_df = materialize(
        rows.observe(observation, *metric_exprs), read_session
    )
    return materialized_df, observation.get
