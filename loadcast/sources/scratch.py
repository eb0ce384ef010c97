"""Intermediate results, stored in the cluster's shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from loadcast.sources.paths import SharedPath, TemporaryFolder, iter_file_relations

_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    return SharedPath(spark, checkpoint_dir).make_temporary_folder(f"loadcast-{label}")


def create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a scratch folder and register it for cleanup with the enclosing :func:`scratch_scope`, if any."""
    folder = create_scratch_folder(spark, "rows")
    if (scope_folders := _scope_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``spark`` session if one is given.

    This truncates the lineage like a checkpoint. It also gives downstream steps column pruning,
    and gives Spark accurate size statistics when it decides whether to broadcast.
    """
    folder = create_scoped_folder(df.sparkSession)
    df.write.parquet(str(folder), mode="append")
    return (spark or df.sparkSession).read.schema(df.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in a long-running application."""
    scope_folders: list[TemporaryFolder] = []
    token = _scope_folders.set(scope_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in scope_folders:
            folder.discard()


def frees_scratch(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete its scratch tables on return, except those its result depends on."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_folders = _scope_folders.get()
        with scratch_scope():
            result = function(*args, **kwargs)
            free_scratch_except(result)
            retained_folders = _scope_folders.get()
            if outer_folders is not None:
                outer_folders.extend(retained_folders)
            retained_folders.clear()
        return result

    return wrapper


def free_scratch_except(*dfs: DataFrame) -> None:
    """Delete the innermost scope's scratch tables, except those that ``dfs`` depend on."""
    scope_folders = _scope_folders.get()
    input_folders = {folder for df in dfs for folder in _iter_input_folders(df)}
    for folder in [
        folder for folder in scope_folders if str(folder) not in input_folders
    ]:
        scope_folders.remove(folder)
        folder.discard()


def _iter_input_folders(df: DataFrame) -> Iterator[str]:
    for relation in iter_file_relations(df):
        yield from relation.location().rootPaths().mkString("\n").splitlines()
