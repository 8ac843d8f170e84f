"""Load archives into typed tables and record the outcomes in the load log.

Tables are partitioned by year, month and archive. A retry therefore overwrites an archive as a
whole, and a late-arriving shard is added to its month without rewriting the others. When a month has many
small archives, they are combined into shared partitions (packs), so the file count grows only with data volume.

Records are parsed, validated, cast and written in a single pass. The driver collects only a few metrics
per file written, uses them to identify the valid archives, and publishes those with a commit record.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    when,
)

from firmatlas.catalog import DATASETS, Dataset
from firmatlas.functions.parsing import cast_to_schema, split_fields_to_columns
from firmatlas.operators.joins import union_by_name
from firmatlas.plans.ingest.inspection import inspect_records
from firmatlas.session import SETTINGS, run_concurrently, parallelism, tuned
from firmatlas.sources import folders, transfers
from firmatlas.sources.commits import Partition, StagingArea, read_published, staging
from firmatlas.sources.load_log import LoadLog, exclude_loaded_archives
from firmatlas.sources.packs import (
    SOURCE_ARCHIVE_COLUMN,
    PACK_PREFIX,
    list_archive_folders,
    filter_pack_names,
    stage_packs_without,
)
from firmatlas.sources.site import ARCHIVE_KEY, download_archives, with_dataset
from firmatlas.sources.tables import partition_path, table_writer
from firmatlas.sources.transfers import Opener, Retries

_OUTCOME_SCHEMA = pa.schema(
    {
        "year": pa.int32(),
        "month": pa.int32(),
        "archive_name": pa.string(),
        "dataset": pa.string(),
        "row_count": pa.int64(),
        "seconds": pa.float64(),
        "error": pa.string(),
    }
)
# Archives up to this size parse in about a second, so a shuffle would not speed them up.
_SMALL_ARCHIVE_BYTES = 2 << 20
# If one month of a table has more small archives than this, combine them into packs of about _PACK_BYTES compressed.
_MAX_FOLDERS_PER_MONTH = 32
_PACK_BYTES = 8 << 20
# Maps each ``inspect_records`` flag that rejects an archive to its error message.
_VALIDATION_ERRORS = {
    "has_surplus": "a record has surplus fields",
    "has_bad_amount": "a record has a bad amount",
}
# Casting a wide table generates a method too large for the JVM to JIT-compile.
_CODEGEN_SETTINGS = {
    name: SETTINGS[name] for name in ["spark.sql.codegen.hugeMethodLimit"]
}
# Send large outcome tables to the executors as Arrow batches to avoid row-by-row conversion during planning.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.localRelationThreshold": "128k"}


@dataclass
class _ArchiveLoad:
    """Load state of a single archive in the current run."""

    dataset: str
    year: int
    month: int
    archive_name: str
    size_bytes: int | None
    row_count: int = 0
    seconds: float = 0.0
    error: str | None = None
    is_packed: bool = False

    @property
    def table_month(self) -> Partition:
        return self.dataset, self.year, self.month

    @property
    def is_small(self) -> bool:
        return self.size_bytes is not None and self.size_bytes <= _SMALL_ARCHIVE_BYTES

    @property
    def partition(self) -> Partition:
        return self.dataset, self.year, self.month, self.archive_name

    @property
    def has_rows(self) -> bool:
        return self.error is None and self.row_count > 0


def to_typed_rows(
    records: DataFrame,
    dataset: Dataset,
    partitions: Sequence[str] = ARCHIVE_KEY,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Cast records to the dataset's schema, keeping the ``partitions`` columns, and sort them for writing."""
    rows = cast_to_schema(
        split_fields_to_columns(records, dataset, *passthrough_cols, *partitions),
        dataset,
    )
    return rows.sortWithinPartitions(*partitions, dataset.key)


def count_stored_rows(
    spark: SparkSession, warehouse: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Count the stored rows per source archive without reading any data columns."""

    def read_archive_keys(dataset: Dataset) -> DataFrame:
        schema = f"{dataset.typed_schema}, {SOURCE_ARCHIVE_COLUMN} string, archive_name string"
        table = read_published(spark, warehouse, dataset.name, schema)
        table = table.withColumn(
            "archive_name", coalesce(SOURCE_ARCHIVE_COLUMN, "archive_name")
        )
        return table.select(lit(dataset.name).alias("dataset"), *ARCHIVE_KEY)

    rows = union_by_name(run_concurrently(spark, read_archive_keys, datasets))
    return rows.groupBy("dataset", *ARCHIVE_KEY).agg(count("*").alias("row_count"))


def _group_by_layout(datasets: Iterable[Dataset]) -> list[list[Dataset]]:
    """Group datasets with the same schema and null markers, such as the code lists, so they load in one pass."""
    groups = defaultdict(list)
    for dataset in datasets:
        groups[tuple(dataset.fields.items()), dataset.null_words].append(dataset)
    return list(groups.values())


def _compressed_size(downloads: DataFrame) -> Column:
    """Return each archive's compressed size, or null if it is unknown without opening the archive."""
    if "size_bytes" in downloads.columns:
        return coalesce("size_bytes", lit(0))
    return (
        coalesce(octet_length("source"), lit(0))
        if dict(downloads.dtypes)["source"] == "binary"
        else lit(None)
    )


def _inspect_archives(
    downloads: DataFrame, datasets: Sequence[Dataset], loads: Mapping[int, _ArchiveLoad]
) -> DataFrame:
    """Run ``inspect_records``, shuffling text only for archives large enough to cause straggler tasks."""
    cores = parallelism(downloads.sparkSession)
    size_threshold = max(
        sum(load.size_bytes or 0 for load in loads.values()) / cores / 4,
        _SMALL_ARCHIVE_BYTES,
    )
    large_ids = [
        key
        for key, load in loads.items()
        if load.size_bytes is None or load.size_bytes > size_threshold
    ]
    if len(large_ids) == len(loads):
        return inspect_records(downloads, datasets)
    is_large = col("archive_id").isin(large_ids)
    records = inspect_records(
        downloads.filter(~is_large),
        datasets,
        whole_in_tasks=min(len(loads) - len(large_ids), cores),
    )
    return (
        records.unionByName(inspect_records(downloads.filter(is_large), datasets))
        if large_ids
        else records
    )


def _mark_loads_for_packing(loads: Iterable[_ArchiveLoad]) -> None:
    small_loads = [load for load in loads if load.is_small]
    counts_by_month = Counter(load.table_month for load in small_loads)
    for load in small_loads:
        load.is_packed = counts_by_month[load.table_month] > _MAX_FOLDERS_PER_MONTH


def _assign_pack_numbers(loads: Mapping[int, _ArchiveLoad]) -> tuple[Column, int]:
    """Return a column with each archive's new pack number (null if unpacked) and the total number of packs."""
    bytes_by_month = Counter()
    cases = []
    num_packs = 0
    for load in loads.values():
        if load.is_packed:
            bytes_by_month[load.table_month] += load.size_bytes
    for (table, year, month), size_bytes in bytes_by_month.items():
        packs_in_month = size_bytes // _PACK_BYTES + 1
        month_filter = f"dataset = '{table}' AND year = {year} AND month = {month}"
        cases.append(
            f"WHEN {month_filter} THEN {num_packs} + int(pmod(xxhash64(archive_id), {packs_in_month}))"
        )
        num_packs += packs_in_month
    is_large = col("archive_id").isin(
        [key for key, load in loads.items() if not load.is_small]
    )
    return when(~is_large, expr(f"CASE {' '.join(cases)} END")), num_packs


def _route_records(
    downloads: DataFrame, datasets: Sequence[Dataset], loads: Mapping[int, _ArchiveLoad]
) -> DataFrame:
    """Return the inspected records with a nullable ``pack`` column and an ``is_stored`` flag.

    A partition directory can be excluded from the commit, but part of a pack cannot. Each pack is therefore
    written by a single task, which sees all records of its archives and filters out the invalid archives.
    """
    unpacked_loads = {key: load for key, load in loads.items() if not load.is_packed}
    unpacked_cols = {"pack": lit(None).cast("string"), "is_stored": col("is_record")}
    if len(unpacked_loads) == len(loads):
        return _inspect_archives(downloads, datasets, loads).withColumns(unpacked_cols)
    cores, (pack_number, num_packs) = parallelism(
        downloads.sparkSession
    ), _assign_pack_numbers(loads)
    records = inspect_records(
        downloads.filter(pack_number.isNotNull()),
        datasets,
        min(len(loads) - len(unpacked_loads), cores),
    )
    has_error = expr(
        f"(error IS NOT NULL OR {' OR '.join(_VALIDATION_ERRORS)}) IS TRUE"
    )
    is_rejected = bool_or(has_error).over(Window.partitionBy("archive_id", "pack"))
    records = records.withColumn("pack", pack_number).repartitionById(num_packs, "pack")
    records = records.withColumn("is_stored", col("is_record") & ~is_rejected)
    records = records.withColumn(
        "pack", concat(lit(f"{PACK_PREFIX}{uuid.uuid4().hex[:16]}-"), "pack")
    )
    if not unpacked_loads:
        return records
    return records.unionByName(
        _inspect_archives(
            downloads.filter(pack_number.isNull()), datasets, unpacked_loads
        ).withColumns(unpacked_cols)
    )


def _stage_rows(
    downloads: DataFrame,
    datasets: Sequence[Dataset],
    stage: StagingArea,
    loads: Mapping[int, _ArchiveLoad],
) -> None:
    """Stage typed rows for ``datasets`` that share a layout, and update ``loads`` with the observed metrics and errors."""
    # Unlike the pattern that identifies an archive's dataset, a prefix filter is pushed down to the responses table scan.
    has_prefix = reduce(
        or_, (col("archive_name").startswith(dataset.stem) for dataset in datasets)
    )
    downloads = downloads.filter(
        has_prefix & col("dataset").isin([dataset.name for dataset in datasets])
    )
    observation = Observation()
    records = _route_records(downloads, datasets, loads).observe(
        observation,
        expr(
            "collect_list(if(is_record, NULL, struct(archive_id, tally, seconds, error))) AS summaries"
        ),
        *(
            collect_set(when(col(flag), col("archive_id"))).alias(flag)
            for flag in _VALIDATION_ERRORS
        ),
    )

    # Archives with duplicate names are validated independently, so each gets its own directory until validated.
    name_counts = Counter(
        load.partition for load in loads.values() if not load.is_packed
    )
    duplicate_name_ids = [
        key
        for key, load in loads.items()
        if not load.is_packed and name_counts[load.partition] > 1
    ]
    dir_name = concat_ws(
        "-",
        "archive_name",
        when(col("archive_id").isin(duplicate_name_ids), col("archive_id")),
    )
    records = records.filter("is_stored").withColumn(
        SOURCE_ARCHIVE_COLUMN, col("archive_name")
    )
    records = records.withColumns(
        {"_table": col("dataset"), "archive_name": coalesce("pack", dir_name)}
    )
    passthrough_cols = [SOURCE_ARCHIVE_COLUMN] * any(
        load.is_packed for load in loads.values()
    )
    partition_cols = ["_table", *ARCHIVE_KEY]
    write_path = folders.new_folder_path(stage.spark, "_pass", stage.root)
    table_writer(
        to_typed_rows(records, datasets[0], partition_cols, passthrough_cols),
        partition_cols,
    ).save(write_path)

    metrics = observation.get
    for archive_id, row_count, seconds, error in metrics["summaries"]:
        load = loads[archive_id]
        load.row_count, load.seconds, load.error = (
            load.row_count + row_count,
            load.seconds + seconds,
            load.error or error,
        )
    for archive_id in loads.keys() - {
        archive_id for archive_id, *_ in metrics["summaries"]
    }:
        loads[archive_id].error = "the archive was withdrawn while the load ran"
    for flag, error in _VALIDATION_ERRORS.items():
        for archive_id in metrics[flag]:
            loads[archive_id].error = loads[archive_id].error or error

    for table in {load.dataset for load in loads.values() if load.has_rows}:
        folders.move(stage.spark, f"{write_path}/_table={table}", stage.path(table))
    for archive_id in duplicate_name_ids:
        if (load := loads[archive_id]).has_rows:
            target_dir = partition_path(
                stage.path(load.dataset), dict(zip(ARCHIVE_KEY, load.partition[1:]))
            )
            temp_dir = f"{target_dir}-{archive_id}"
            folders.move_all(
                stage.spark,
                folders.list_names(stage.spark, temp_dir),
                temp_dir,
                target_dir,
                prefix=f"{archive_id}-",
            )


def _stage_tables(
    downloads: DataFrame,
    datasets: Sequence[Dataset],
    stage: StagingArea,
    loads: Mapping[int, _ArchiveLoad],
) -> dict[str, Exception]:
    """Stage the tables concurrently and return the exception for each one that cannot be written or published."""
    failures = {}

    def stage_group(group: Sequence[Dataset]) -> None:
        tables = [dataset.name for dataset in group]
        try:
            _stage_rows(
                downloads,
                group,
                stage,
                {key: load for key, load in loads.items() if load.dataset in tables},
            )
        except (Py4JJavaError, PySparkException, OSError) as exc:
            failures.update(dict.fromkeys(tables, exc))

    pending_tables = {load.dataset for load in loads.values()}
    with tuned(stage.spark, _CODEGEN_SETTINGS):
        run_concurrently(
            stage.spark,
            stage_group,
            _group_by_layout(
                dataset for dataset in datasets if dataset.name in pending_tables
            ),
        )
    # A commit must be able to complete, so exclude any table whose directory cannot be created.
    for table in {load.dataset for load in loads.values() if load.has_rows}:
        try:
            folders.make_folder(stage.spark, f"{stage.warehouse}/{table}")
        except Py4JJavaError as exc:
            failures[table] = exc
    for load in loads.values():
        if load.dataset in failures:
            load.error = load.error or "the table could not be written"
    return failures


def _commit_valid_archives(
    stage: StagingArea,
    datasets: Sequence[Dataset],
    processed_loads: Iterable[_ArchiveLoad],
) -> None:
    """Commit the valid archives, removing previously stored rows, packed or not, for all ``processed_loads``."""
    spark = stage.spark
    datasets_by_name = {dataset.name: dataset for dataset in datasets}
    loads_by_month = defaultdict(list)
    for load in processed_loads:
        loads_by_month[load.table_month].append(load)
    staged_partitions = set()
    replaced_partitions = set()

    def prepare_month_commit(table_month: Partition) -> None:
        (table, year, month), loads = table_month, loads_by_month[table_month]
        archive_names = {load.archive_name for load in loads}
        existing_dirs = list_archive_folders(
            spark, f"{stage.warehouse}/{table}", year, month
        )
        replaced_dirs = {load.archive_name for load in loads if not load.is_packed} | (
            archive_names & existing_dirs
        )
        staged_dirs = {
            load.archive_name for load in loads if load.has_rows and not load.is_packed
        }
        if packs := filter_pack_names(existing_dirs):
            replaced_dirs.update(
                stage_packs_without(
                    stage, datasets_by_name[table], year, month, packs, archive_names
                )
            )
        if packs or any(load.is_packed for load in loads):
            staged_dirs.update(
                filter_pack_names(
                    list_archive_folders(spark, stage.path(table), year, month)
                )
            )
        staged_partitions.update([(*table_month, name) for name in staged_dirs])
        replaced_partitions.update([(*table_month, name) for name in replaced_dirs])

    run_concurrently(spark, prepare_month_commit, list(loads_by_month))
    stage.commit(
        ARCHIVE_KEY, staged_partitions, replaced_partitions - staged_partitions
    )


def _build_outcomes_df(
    spark: SparkSession, loads: Mapping[int, _ArchiveLoad]
) -> DataFrame:
    with tuned(spark, _ARROW_BATCH_SETTINGS):
        outcomes = spark.createDataFrame(
            pa.Table.from_pylist(
                [vars(load) for load in loads.values()], _OUTCOME_SCHEMA
            )
        )
    return outcomes.selectExpr(
        *ARCHIVE_KEY,
        "dataset",
        "if(error IS NULL, 'loaded', 'failed') AS status",
        "if(error IS NULL, row_count, NULL) AS row_count",
        "seconds",
        "error",
    )


def load_archives(
    downloads: DataFrame,
    warehouse: str,
    datasets: Sequence[Dataset] = DATASETS,
    land: bool = False,
    opener: Opener = transfers.open_url,
    retries: Retries = Retries(),
) -> DataFrame:
    """Load the ``downloads`` that belong to ``datasets`` and return one outcome row per archive.

    Each row is written once, and each archive is published atomically. An invalid archive stores
    no rows and does not block the others. The ``loaded`` log entry is written last, so an interrupted
    run can simply be retried and its output is overwritten. If ``land`` is set, the archives are first
    copied to a temporary landing directory that is deleted when the run ends.

    If a table cannot be written, the remaining tables are committed and logged before the error is
    raised, since this is a storage failure that a retry may resolve.
    """
    spark = downloads.sparkSession
    downloads = with_dataset(downloads, datasets)
    pending = downloads.select(
        "archive_id",
        "dataset",
        *ARCHIVE_KEY,
        lit(None) if land else _compressed_size(downloads),
    )
    loads = {
        archive_id: _ArchiveLoad(*fields) for archive_id, *fields in pending.collect()
    }
    if not loads:
        folders.make_folder(spark, warehouse)
        return _build_outcomes_df(spark, loads)
    log = LoadLog(spark, warehouse)
    log.append(_build_outcomes_df(spark, loads).select(*ARCHIVE_KEY), lit("started"))

    with folders.scratch_folder(spark, "load") as scratch_dir, staging(
        spark, warehouse
    ) as stage:
        if land:
            downloads = download_archives(
                downloads, f"{scratch_dir}/landing", scratch_dir, opener, retries
            )
            for archive_id, size_bytes in downloads.select(
                "archive_id", _compressed_size(downloads)
            ).collect():
                loads[archive_id].size_bytes = size_bytes
        _mark_loads_for_packing(loads.values())
        failures = _stage_tables(downloads, datasets, stage, loads)
        _commit_valid_archives(
            stage,
            datasets,
            (load for load in loads.values() if load.dataset not in failures),
        )

    outcomes = _build_outcomes_df(spark, loads)
    log.append(outcomes, col("status"))
    if failures:
        raise ExceptionGroup(
            f"could not write {', '.join(failures)} in {warehouse}",
            list(failures.values()),
        )
    return outcomes


def load_new_archives(
    downloads: DataFrame, warehouse: str, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Run ``load_archives``, skipping archives already marked as loaded in the warehouse's load log."""
    load_archives(
        exclude_loaded_archives(
            downloads, LoadLog(downloads.sparkSession, warehouse).state()
        ),
        warehouse,
        datasets,
    )
