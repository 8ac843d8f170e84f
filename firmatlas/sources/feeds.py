"""Auxiliary input tables for the registry: source archives, the load log and user lookup requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmatlas.sources import folders


@dataclass(frozen=True)
class Feed:
    """A Parquet file or folder ``<root>/<name>.parquet`` with a declared schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{root}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, root: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the feed as a stream that also picks up files added later."""
        path = f"{root}/{self.name}.parquet"
        if not folders.is_folder(spark, path):
            # The file stream source accepts a folder or a glob, but not a single file path.
            path = f"{root}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


SOURCE_ARCHIVES = Feed(
    "source_archives",
    "archive_id bigint, year int, month int, archive_name string, published_at timestamp, "
    "http_status int, content binary",
)
LOAD_LOG = Feed(
    "load_log",
    "entry_id bigint, logged_at timestamp, year int, month int, archive_name string, event string, "
    "http_status int, seconds double, error string",
)
LOOKUP_REQUESTS = Feed(
    "lookup_requests",
    "request_id bigint, requested_at timestamp, year string, month string, cnpj_basico string",
)
