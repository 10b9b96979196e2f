"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidemark.session import work_path
from tidemark.streaming.fs import remove_path


class Stored:
    """A result written once; ``rows`` reads it back, also after executors are lost.

    Call ``drop`` when no plan that is still to run reads the rows: it removes the files written here.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark, self._path = df.sparkSession, work_path(df.sparkSession, f"step-{uuid.uuid4().hex}")
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        remove_path(self._spark, self._path)
