"""Read and write Parquet tables for monthly snapshots and full results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from firmatlas.catalog import PARTITION_COLUMNS
from firmatlas.functions.periods import validate_year_month
from firmatlas.sources import folders

# Caps files at roughly 120 MB, assuming about 60 compressed bytes per establishment.
MAX_ROWS_PER_FILE = 2_000_000
# A Bloom filter on the company key lets lookups skip row groups even when every file spans the full
# key range, as in a month that has not been compacted. Each filter uses the smallest size from 1 KB to
# 1 MB that keeps the false positive rate under 1%; the largest is enough for a full row group.
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.row.count.limit": 500_000,
    "parquet.bloom.filter.enabled#cnpj_basico": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#cnpj_basico": 11,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the ``schema`` columns from ``path``, or return an empty DataFrame if the path does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def table_writer(
    rows: DataFrame,
    partitions: Sequence[str] = (),
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> DataFrameWriter:
    """Build the standard writer: Snappy Parquet, capped rows per file and a Bloom filter on any company key."""
    writer = rows.write.format("parquet").partitionBy(*partitions)
    bloom_options = _BLOOM_FILTER_OPTIONS if "cnpj_basico" in rows.columns else {}
    return writer.options(
        compression="snappy", maxRecordsPerFile=max_rows_per_file, **bloom_options
    )


def overwrite_table(
    rows: DataFrame, output_dir: str | None, name: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>`` with ``rows`` and read it back.

    The table has its own folder, so nothing else in ``output_dir`` is overwritten.
    """
    spark = rows.sparkSession
    path = f"{output_dir or folders.new_folder_path(spark, 'output')}/{name}"
    table_writer(rows, partitions).save(
        path, mode="overwrite", partitionOverwriteMode="static"
    )
    return read_table(spark, path, rows.schema)


def write_partitions(
    rows: DataFrame,
    path: str,
    partitions: Sequence[str] = PARTITION_COLUMNS,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write ``rows`` as Snappy Parquet with dynamic partition overwrite, committed once all rows are written."""
    table_writer(rows, partitions, max_rows_per_file).save(
        path, mode="overwrite", partitionOverwriteMode="dynamic"
    )


def partition_path(path: str, partition_spec: Mapping[str, object]) -> str:
    return "/".join(
        [path, *(f"{name}={value}" for name, value in partition_spec.items())]
    )


def month_folders(spark: SparkSession, table_path: str) -> list[tuple[int, str]]:
    """Return ``(period, path)`` for each monthly partition of a table, without listing its files."""

    def list_partitions(parent: str, column: str) -> list[tuple[int, str]]:
        names = (
            name
            for name in folders.list_names(spark, parent)
            if name.startswith(f"{column}=")
        )
        return [
            (int(name.removeprefix(f"{column}=")), f"{parent}/{name}") for name in names
        ]

    years = list_partitions(table_path, "year")
    return [
        (100 * year + month, path)
        for year, parent in years
        for month, path in list_partitions(parent, "month")
    ]


def truncate_partition(
    spark: SparkSession,
    path: str,
    partition_spec: Mapping[str, object],
    schema: StructType,
) -> None:
    """Truncate one partition, which dynamic partition overwrite cannot do."""
    partition_dir = partition_path(path, partition_spec)
    if folders.exists(spark, partition_dir):
        create_empty_df(spark, schema).drop(*partition_spec).write.mode(
            "overwrite"
        ).parquet(partition_dir)


def with_period_columns(
    rows: DataFrame, year: int | str, month: int | str
) -> DataFrame:
    """Add the integer ``year`` and ``month`` columns that identify a snapshot."""
    year, month = validate_year_month(year, month)
    return rows.withColumns({"year": lit(year), "month": lit(month)})


def overwrite_month(
    rows: DataFrame, path: str, year: int | str, month: int | str
) -> DataFrame:
    """Overwrite one monthly partition with ``rows`` and read it back."""
    spark = rows.sparkSession
    year, month = validate_year_month(year, month)
    write_metrics = Observation()
    snapshot_df = with_period_columns(rows, year, month).observe(
        write_metrics, count("*").alias("rows")
    )
    write_partitions(snapshot_df, path)
    if not write_metrics.get["rows"]:
        truncate_partition(
            spark, path, {"year": year, "month": month}, snapshot_df.schema
        )
    stored_df = read_table(spark, path, snapshot_df.schema)
    return stored_df.filter((col("year") == year) & (col("month") == month)).select(
        *rows.columns
    )
