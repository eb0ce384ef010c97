"""Distribute tokenizer files to executors and cache the loaded tokenizer across tasks."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import TypeVar

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from loadcast.sources.paths import SharedPath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

Loaded = TypeVar("Loaded")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the number of tokenizer threads per task."""

    content: bytes
    threads: int

    @classmethod
    def read(
        cls, spark: SparkSession, path: str | None, default_name: str
    ) -> Vocabulary:
        """Read ``path``, or ``default_name`` in the local ``TOKENIZER_DIR`` directory if no path is given.

        Each task uses ``spark.task.cpus`` threads, with a minimum of two.
        """
        path = (
            path
            or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{default_name}"
        )
        return cls(
            SharedPath(spark, path).read(),
            max(2, int(spark.conf.get("spark.task.cpus", "1"))),
        )

    def load(self, build: Callable[[bytes], Loaded]) -> Loaded:
        """Load the tokenizer with ``build``. Each worker caches the most recent one, including its word cache."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return _load_tokenizer(build, self.content)


def sanitize_text(column: str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings, keeping the column name."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


@lru_cache(maxsize=1)
def _load_tokenizer(build: Callable[[bytes], Loaded], content: bytes) -> Loaded:
    return build(content)
