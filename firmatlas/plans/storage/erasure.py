"""Erase personal data from every month and every file of the stored partner table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from firmatlas.catalog import PARTNERS, PARTITION_COLUMNS
from firmatlas.functions.text import fold
from firmatlas.operators.joins import skew_safe_join
from firmatlas.plans.storage.snapshots import is_stored_by_archive
from firmatlas.sources import folders
from firmatlas.sources.commits import REPLACED_DIR, STAGING_DIR, finish_commit
from firmatlas.sources.packs import SOURCE_ARCHIVE_COLUMN, PACK_PREFIX
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import read_table, write_partitions
from firmatlas.sources.workspace import Workspace, workspace

# PII columns for each role a person can have in a row: name first, number second, then any others.
_PII_COLUMNS_BY_ROLE = {
    "partner": ("nome_do_socio", "cpf_cnpj_do_socio", "faixa_etaria"),
    "representative": ("nome_do_representante", "representante_legal"),
}
_IS_AFFECTED = " OR ".join(f"{role} IS NOT NULL" for role in _PII_COLUMNS_BY_ROLE)
_PARTNER_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PARTNERS.fields.items()
)
_JOURNAL_DIR = "_erasing"
_DONE_MARKER = "done"
_LOG_SCHEMA = "erased_at timestamp, year int, month int, changed_rows bigint"


def erasure_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the number of partner rows changed per erasure and month. The log contains no PII."""
    return read_table(spark, f"{warehouse}/erasures", _LOG_SCHEMA)


def _normalise_persons(erasure_requests: DataFrame) -> DataFrame:
    return (
        erasure_requests.select(
            fold("name").alias("name"), col("number").cast("string")
        )
        .dropna()
        .distinct()
    )


def _flag_matching_rows(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add a flag column per role, non-null where the person in that role matches one of ``persons``."""
    for role, (name_col, number_col, *_) in _PII_COLUMNS_BY_ROLE.items():
        rows = rows.withColumn("folded", fold(name_col))
        rows = skew_safe_join(
            rows,
            persons.withColumn(role, lit(True)),
            {"folded": "name", number_col: "number"},
        ).drop("folded")
    return rows


def _redact_flagged_rows(flagged_df: DataFrame) -> DataFrame:
    redacted_columns = {
        name: when(isnull(role), col(name))
        for role, names in _PII_COLUMNS_BY_ROLE.items()
        for name in names
    }
    return flagged_df.withColumns(
        {**redacted_columns, "changed": expr(_IS_AFFECTED)}
    ).drop(*_PII_COLUMNS_BY_ROLE)


@dataclass(frozen=True)
class _JournaledRewrite:
    """Rewrite partitions of the partner table under ``root`` in place, leaving no old files behind.

    New rows go to a write-ahead journal first. A numbered marker records the journal once it is fully
    written, and the next marks it as applied. Between the two, the journal alone can restore the partitions.
    """

    spark: SparkSession
    root: str

    def _markers(self) -> list[str]:
        names = sorted(
            folders.list_names(self.spark, f"{self.root}/{_JOURNAL_DIR}/markers")
        )
        return [name.partition("-")[2] for name in names]

    def _mark(self, state: str) -> None:
        folders.touch(
            self.spark,
            f"{self.root}/{_JOURNAL_DIR}/markers/{len(self._markers()):09d}-{state}",
        )

    def _open_journal(self) -> str | None:
        last_marker = [_DONE_MARKER, *self._markers()][-1]
        return (
            None
            if last_marker == _DONE_MARKER
            else f"{self.root}/{_JOURNAL_DIR}/{last_marker}"
        )

    def _finish(self) -> None:
        """Apply the pending journal, if any, and log its row counts. This is idempotent."""
        if (journal_path := self._open_journal()) is None:
            return
        rows = self.spark.read.parquet(journal_path)
        partition_cols = [
            name
            for name in rows.columns
            if name not in (*PARTNERS.fields, SOURCE_ARCHIVE_COLUMN, "changed")
        ]
        sorted_df = rows.drop("changed").sortWithinPartitions(
            *partition_cols, PARTNERS.key
        )
        write_partitions(sorted_df, f"{self.root}/{PARTNERS.name}", partition_cols)
        by_month = rows.groupBy(
            *(col(name).cast("int").alias(name) for name in PARTITION_COLUMNS)
        )
        counts = by_month.agg(
            count_if("changed").alias("changed_rows"),
            lit(datetime.now(UTC)).alias("erased_at"),
        )
        erasure_id = lit(len(self._markers()) // 2 + 1)
        write_partitions(
            counts.withColumn("erasure", erasure_id),
            f"{self.root}/erasures",
            ["erasure"],
        )
        self._mark(_DONE_MARKER)

    def _erase_in_spent_journals(self, persons: DataFrame, scratch: Workspace) -> None:
        """Redact journals left by interrupted runs, which may contain persons from a later erasure request."""
        for name in set(
            folders.list_names(self.spark, f"{self.root}/{_JOURNAL_DIR}")
        ) - {"markers"}:
            path = f"{self.root}/{_JOURNAL_DIR}/{name}"
            flagged_df = _flag_matching_rows(
                read_table(self.spark, path, _PARTNER_SCHEMA), persons
            )
            scratch.save(_redact_flagged_rows(flagged_df)).write.parquet(
                path, mode="overwrite"
            )

    def erase(self, persons: DataFrame, scratch: Workspace) -> None:
        self._finish()
        self._erase_in_spent_journals(persons, scratch)
        # Read partition columns as strings so that each partition is written back to its exact original path.
        table_path = f"{self.root}/{PARTNERS.name}"
        partition_cols = [
            *PARTITION_COLUMNS,
            *["archive_name"] * is_stored_by_archive(self.spark, table_path),
        ]
        schema = ", ".join(
            [
                _PARTNER_SCHEMA,
                *(
                    f"{name} string"
                    for name in (SOURCE_ARCHIVE_COLUMN, *partition_cols)
                ),
            ]
        )
        partners_df = read_table(self.spark, table_path, schema)
        partition_key = concat_ws("/", *partition_cols)
        affected_partitions = (
            _flag_matching_rows(partners_df, persons)
            .filter(_IS_AFFECTED)
            .agg(collect_set(partition_key))
            .first()[0]
        )
        if not affected_partitions:
            return
        if not any(f"/{PACK_PREFIX}" in path for path in affected_partitions):
            partners_df = partners_df.drop(SOURCE_ARCHIVE_COLUMN)
        journal_dir = f"{self.root}/{_JOURNAL_DIR}"
        with folders.scratch_folder(
            self.spark,
            "journal",
            journal_dir,
            lambda path: path == self._open_journal(),
        ) as path:
            _redact_flagged_rows(
                _flag_matching_rows(
                    partners_df.filter(partition_key.isin(affected_partitions)), persons
                )
            ).write.parquet(path)
            self._mark(path.rpartition("/")[2])
            self._finish()


def _find_leftover_copies(spark: SparkSession, warehouse: str) -> list[str]:
    """Return the staging and hidden directories where other interrupted jobs have left partner rows."""

    def contains_partner_files(directory: str) -> bool:
        files = (
            f"{directory}/{file}"
            for file in folders.list_files_recursive(spark, f"{warehouse}/{directory}")
        )
        return any(
            f"{PARTNERS.name}/" in file and file.endswith(".parquet") for file in files
        )

    staging_paths = (
        f"{STAGING_DIR}/{name}"
        for name in folders.list_names(spark, f"{warehouse}/{STAGING_DIR}")
    )
    hidden_paths = (
        f"{PARTNERS.name}/{name}"
        for name in folders.list_names(spark, f"{warehouse}/{PARTNERS.name}", "[._]*")
    )
    candidate_dirs = (
        path
        for path in (*staging_paths, *hidden_paths)
        if folders.is_folder(spark, f"{warehouse}/{path}")
    )
    return [
        f"{warehouse}/{directory}"
        for directory in candidate_dirs
        if contains_partner_files(directory)
    ]


def erase_persons(erasure_requests: DataFrame, warehouse: str) -> DataFrame:
    """Erase the persons in ``erasure_requests`` from all months of the partner table, and return the table.

    Persons are matched on ``name``, ignoring case and accents, and on the exact masked ``number``; requests
    missing either are ignored. A partner's name, number and age band are set to null, as are a
    representative's name and number. No rows are deleted, and duplicate requests and reruns have no effect.

    One column-pruned scan finds the matching partitions, and only those are rewritten. Partitions
    replaced by earlier commits are redacted too. Rerun an interrupted erasure before anything else
    writes to the table; no rows are lost or duplicated. ``erasure_log`` records the changed row counts.

    Partial files from other interrupted jobs cannot be rewritten. If any exist, an error listing their
    directories is raised after the erasure, which is incomplete until an operator removes them.
    """
    spark = erasure_requests.sparkSession
    if Registry(spark, warehouse).is_raw(PARTNERS) or folders.exists(
        spark, f"{warehouse}/{PARTNERS.first_archive}"
    ):
        raise ValueError(
            f"{warehouse} holds partners as a raw extract or an old store; store or migrate them first"
        )
    finish_commit(spark, warehouse)
    replaced_dirs = (
        f"{warehouse}/{REPLACED_DIR}/{name}"
        for name in folders.list_names(spark, f"{warehouse}/{REPLACED_DIR}")
    )
    with workspace(spark, "erasure") as scratch:
        persons = scratch.save(_normalise_persons(erasure_requests))
        for root in (warehouse, *replaced_dirs):
            if folders.exists(spark, f"{root}/{PARTNERS.name}"):
                _JournaledRewrite(spark, root).erase(persons, scratch)
    if leftover_dirs := _find_leftover_copies(spark, warehouse):
        raise RuntimeError(
            f"the tables are erased, but stopped jobs have left partner rows in {leftover_dirs}"
        )
    return Registry(spark, warehouse).table(PARTNERS)
