"""Cutting lineage by writing intermediate results to the cluster's shared folder.

A written table survives the loss of any executor and keeps the plans of iterative jobs short.
Unlike a checkpoint it also has a true size, from which the planner chooses how to join it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from firmatlas.sources.folders import new_folder_path, scratch_folder, shared_folder

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def new_table_path(spark: SparkSession, folder: str | None = None) -> str:
    """An unused path within ``folder``: by default the shared one, unless the call is within ``saving_for_now``."""
    return new_folder_path(spark, "table", folder or _job_folder.get())


def save(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a ``new_table_path``, and read them back."""
    spark = rows.sparkSession
    path = new_table_path(spark, folder)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_measured(
    rows: DataFrame, measure: Column, folder: str | None = None
) -> tuple[DataFrame, object]:
    """``save``, and the value of the aggregate ``measure``, taken during the same pass."""
    observation = Observation()
    stored = save(rows.observe(observation, measure.alias("measure")), folder)
    return stored, observation.get["measure"]


class Workspace:
    """Tables that are needed only while a job runs."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def save(self, rows: DataFrame) -> DataFrame:
        return save(rows, self.folder)

    def save_measured(
        self, rows: DataFrame, measure: Column
    ) -> tuple[DataFrame, object]:
        return save_measured(rows, measure, self.folder)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """A workspace that is removed when the block ends. Keep the result with the function ``save``."""
    with scratch_folder(spark, label) as folder:
        yield Workspace(folder)


@contextmanager
def saving_for_now(spark: SparkSession, label: str) -> Iterator[str]:
    """Tables that are saved without a folder last only until the block ends. Gives the folder for those that stay."""
    outer = _job_folder.get()
    with scratch_folder(spark, label) as folder:
        _job_folder.set(folder)
        try:
            yield outer or shared_folder(spark)
        finally:
            _job_folder.set(outer)


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the result of ``job``, and then remove every table that it saved on the way."""

    @wraps(job)
    def tidy_job(spark: SparkSession, *arguments, **options) -> DataFrame:
        with saving_for_now(spark, job.__name__) as lasting:
            return save(job(spark, *arguments, **options), lasting)

    return tidy_job
