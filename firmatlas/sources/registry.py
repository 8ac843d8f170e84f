"""Typed access to the nine registry tables, read from a warehouse or from raw extracts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from firmatlas import catalog
from firmatlas.catalog import PARTITION_COLUMNS, Dataset
from firmatlas.functions.identifiers import cnpj
from firmatlas.functions.labels import is_active
from firmatlas.functions.parsing import parse_int_param, cast_to_schema
from firmatlas.functions.periods import period
from firmatlas.session import run_concurrently
from firmatlas.sources import folders
from firmatlas.sources.commits import finish_commit, read_published
from firmatlas.sources.tables import write_partitions


def snapshot_filter(year: int | str | None, month: int | str | None) -> Column:
    """Build a predicate for one monthly snapshot. A null or malformed parameter matches no rows."""
    return (col("year") == lit(parse_int_param(year))) & (
        col("month") == lit(parse_int_param(month))
    )


def company_key_filter(*keys: str | None) -> Column:
    """Build a predicate for the given company keys. Keys are not padded or cleaned, and null matches no rows."""
    return col("cnpj_basico").isin([str(key) for key in keys if key is not None])


def list_snapshot_periods(df: DataFrame) -> list[int]:
    """Collect a table's distinct periods in ascending order. The list grows by only twelve a year."""
    return sorted(row[0] for row in df.select(period()).distinct().collect())


@dataclass(frozen=True)
class Registry:
    """Typed access to the tables under ``root``, optionally filtered by month or company.

    A table is read from the string-typed raw extract ``<root>/<table>.parquet`` if it exists,
    and otherwise from the typed table ``<root>/<table>`` written by the loaders. The last fallback
    is a typed table named after the first archive, such as ``<root>/Empresas0``.
    Filters are applied before casting so that they are pushed down to the Parquet scan.
    """

    spark: SparkSession
    root: str
    months: Column | None = None
    company: Column | None = None
    # The periods that ``months`` can match, if known without reading any data.
    periods: Sequence[int] | None = None

    # Whether the data covers a single month and the tables sharing the company key are bucketed identically.
    colocated = False

    def at(self, year: int | str | None, month: int | str | None) -> Registry:
        snapshot_period = 100 * (parse_int_param(year) or 0) + (
            parse_int_param(month) or 0
        )
        return replace(
            self, months=snapshot_filter(year, month), periods=[snapshot_period]
        )

    def during(self, periods: Sequence[int]) -> Registry:
        years = sorted({year_month // 100 for year_month in periods})
        return replace(
            self,
            months=col("year").isin(years) & period().isin(list(periods)),
            periods=periods,
        )

    def until(self, last_period: int) -> Registry:
        year, month = divmod(last_period, 100)
        return replace(
            self,
            months=expr(f"year < {year} OR (year = {year} AND month <= {month})"),
            periods=None,
        )

    def for_companies(self, *keys: str | None) -> Registry:
        return replace(self, company=company_key_filter(*keys))

    def table_path(self, dataset: Dataset) -> str:
        return f"{self.root}/{dataset.name}"

    def extract_path(self, dataset: Dataset) -> str:
        return f"{self.root}/{dataset.name}.parquet"

    def is_raw(self, dataset: Dataset) -> bool:
        return folders.exists(self.spark, self.extract_path(dataset))

    def _narrow(self, df: DataFrame, dataset: Dataset) -> DataFrame:
        if self.months is not None:
            df = df.filter(self.months)
        if self.company is not None and "cnpj_basico" in dataset.fields:
            df = df.filter(self.company)
        return df

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw extract without casting its fields."""
        raw_df = self.spark.read.schema(dataset.raw_schema).parquet(
            self.extract_path(dataset)
        )
        return self._narrow(raw_df, dataset)

    def table(self, dataset: Dataset) -> DataFrame:
        """Read a dataset with its typed schema. The result is empty if it has not been loaded yet."""
        if self.is_raw(dataset):
            return cast_to_schema(self.raw(dataset), dataset)
        if not folders.exists(self.spark, self.root):
            raise FileNotFoundError(f"there is no registry at {self.root}")
        names = (dataset.name, dataset.first_archive)
        name = next(
            (
                name
                for name in names
                if folders.exists(self.spark, f"{self.root}/{name}")
            ),
            dataset.name,
        )
        return self._narrow(
            read_published(self.spark, self.root, name, dataset.typed_schema), dataset
        )

    def keyed(self, dataset: Dataset) -> DataFrame:
        """Return typed rows with a non-null company key or code, adding a ``period`` column."""
        return (
            self.table(dataset)
            .filter(col(dataset.key).isNotNull())
            .withColumn("period", period())
        )

    def establishments(self) -> DataFrame:
        """Return establishments with a non-null company key, adding ``period`` and ``cnpj`` columns."""
        return self.keyed(catalog.ESTABLISHMENTS).withColumn("cnpj", cnpj())

    def active_establishments(self) -> DataFrame:
        return self.establishments().filter(is_active())

    def descriptions(
        self, dataset: Dataset, code_col: str, description_col: str
    ) -> DataFrame:
        """Return a lookup table deduplicated by code, keeping the maximum description."""
        grouped = self.keyed(dataset).groupBy(col("codigo").alias(code_col))
        return grouped.agg(F.max("descricao").alias(description_col))

    def company_names(self) -> DataFrame:
        """Return one row per company, keeping the maximum legal name."""
        grouped = self.keyed(catalog.COMPANIES).groupBy("cnpj_basico")
        return grouped.agg(F.max("razao_social").alias("razao_social"))

    def store(self, datasets: Iterable[Dataset], warehouse: str) -> Registry:
        """Write typed tables to ``warehouse``, partitioned by year and month and sorted by key within files."""
        target = replace(self, root=warehouse)
        finish_commit(self.spark, warehouse)

        def write_dataset(dataset: Dataset) -> None:
            sorted_df = self.table(dataset).sortWithinPartitions(
                *PARTITION_COLUMNS, dataset.key
            )
            write_partitions(sorted_df, target.table_path(dataset))

        run_concurrently(self.spark, write_dataset, datasets)
        return target

    def stored_once(
        self,
        datasets: Sequence[Dataset],
        write_fn: Callable[[str], object],
        label: str,
        warehouse: str | None = None,
    ) -> Registry:
        """Return a registry for the warehouse, calling ``write_fn`` only if the raw extracts are new or changed.

        ``label`` is the store type, optionally followed by a slash and the name of a part of that store.
        A marker file, written last, records which version of the extracts that part was built from.
        """
        paths = [
            folders.qualify_path(self.spark, self.extract_path(dataset))
            for dataset in datasets
        ]
        fingerprints = [
            (path, folders.get_fingerprint(self.spark, path)) for path in paths
        ]
        version = hashlib.sha256(repr(fingerprints).encode()).hexdigest()[:32]
        warehouse = (
            warehouse
            or f"{folders.shared_folder(self.spark)}/{label.partition('/')[0]}-{version}"
        )
        marker_dir = f"{warehouse}/_stored/{label.rpartition('/')[2]}"
        markers = sorted(folders.list_names(self.spark, marker_dir))
        if not markers or not markers[-1].endswith(version):
            write_fn(warehouse)
            folders.touch(self.spark, f"{marker_dir}/{len(markers):06d}-{version}")
        return replace(self, root=warehouse)
