"""Store a table's history as its latest full snapshot plus reverse deltas for earlier months.

No primary key is assumed: a snapshot is a multiset of rows, and a delta records how many more or fewer
``copies`` of each distinct row a month has than the next. Deltas are additive, so any month can be
restored with a single aggregation, regardless of its age.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from firmatlas.catalog import LARGE_DATASETS, Dataset, get_dataset
from firmatlas.functions.identifiers import fingerprint
from firmatlas.functions.periods import to_period, split_period
from firmatlas.operators.joins import union_by_name
from firmatlas.operators.numbering import DUPLICATES_PER_TASK
from firmatlas.session import run_concurrently, parallelism
from firmatlas.sources import folders
from firmatlas.sources.registry import Registry, list_snapshot_periods
from firmatlas.sources.tables import (
    truncate_partition,
    create_empty_df,
    with_period_columns,
    table_writer,
    write_partitions,
)
from firmatlas.sources.workspace import save

# Months compared per aggregation. Each adds a count column to the shuffle and a period to the commit marker's name.
MONTHS_PER_BATCH = 12

_LATEST = "latest"
_METRIC_COLUMNS = (
    "rows_to_add",
    "rows_to_remove",
    "row_count",
    "distinct_rows",
    "filled_values",
)


def _checksum_aggregates(row_hash: Column, copies: Column) -> list[Column]:
    """Return aggregates for the row count and the sum of row hashes. Like the deltas, both are additive."""
    return [
        F.sum(copies).alias("rows"),
        F.sum(row_hash.cast("decimal(19, 0)") * copies).alias("hashes"),
    ]


def _find_checksum_mismatches(
    periods: Iterable[int],
    months: Mapping[int, dict],
    delta_checksums: Mapping[int, dict],
) -> list[int]:
    """Return the periods whose checksums do not equal the next month's checksums plus those of their delta."""

    def get_metric(checksums: Mapping[int, dict], period: int, name: str) -> int:
        return int(checksums.get(period, {}).get(name) or 0)

    def reconciles(older: int, newer: int, name: str) -> bool:
        return get_metric(months, older, name) == get_metric(
            months, newer, name
        ) + get_metric(delta_checksums, older, name)

    return [
        pair[0]
        for pair in pairwise(periods)
        if not (reconciles(*pair, "rows") and reconciles(*pair, "hashes"))
    ]


@dataclass(frozen=True)
class SnapshotHistory:
    """The snapshot history of one table, stored under ``root``. Assumes a single writer.

    Each batch writes its commit marker last, so an interrupted batch has no visible effect. The marker's
    name encodes a sequence number, the periods added and the folder with the last period's full snapshot.
    """

    spark: SparkSession
    root: str
    dataset: Dataset

    def _path(self, name: str) -> str:
        return f"{self.root}/{self.dataset.name}/{name}"

    def _markers(self) -> list[tuple[int, str]]:
        names = sorted(folders.list_names(self.spark, self._path("_markers")))
        parts = (name.split("-", 2) for name in names)
        return [
            (int(period), folder)
            for _, periods, folder in parts
            for period in periods.split("_")
        ]

    def _mark(self, periods: Iterable[int], folder: str) -> None:
        name = f"{len(self._markers()):09d}-{'_'.join(map(str, periods))}-{folder.rpartition('/')[2]}"
        folders.touch(self.spark, self._path(f"_markers/{name}"))

    def periods(self) -> list[int]:
        return sorted({period for period, _ in self._markers()})

    def _read(self, path: str, *extra_fields: str) -> DataFrame:
        fields = (f"`{name}` {dtype}" for name, dtype in self.dataset.fields.items())
        return self.spark.read.schema(", ".join([*fields, *extra_fields])).parquet(path)

    def _whole(self, path: str) -> DataFrame:
        return self._read(path).withColumn("copies", lit(1).cast("long"))

    def _difference(self, period: int) -> DataFrame:
        return self._read(self._path(f"differences/period={period}"), "copies bigint")

    def _net(self, rows: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Sum ``count_columns`` per distinct row, dropping rows whose sums are all zero."""
        summed_df = rows.groupBy(*self.dataset.columns).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return summed_df.filter(" OR ".join(f"`{name}` != 0" for name in count_columns))

    def steps(self) -> DataFrame:
        """Return all deltas with ``copies`` and the ``period`` they restore. The latest snapshot is a delta from an empty table."""
        *earlier_periods, latest_period = self.periods()
        deltas = {period: self._difference(period) for period in earlier_periods}
        deltas[latest_period] = self._whole(self._path(self._markers()[-1][1]))
        return union_by_name(
            df.withColumn("period", lit(period)) for period, df in deltas.items()
        )

    def restore(
        self, period: int, copies_per_task: int = DUPLICATES_PER_TASK
    ) -> DataFrame:
        """Reconstruct the typed rows of one month, including duplicates."""
        if period not in self.periods():
            raise ValueError(
                f"the history of {self.dataset.name} holds {self.periods()}, but not {period}"
            )
        counts_df = self._net(self.steps().filter(col("period") >= period), ["copies"])
        # Explode heavily duplicated rows across multiple tasks to avoid skew; other rows need no second shuffle.
        chunk_offsets = sequence(
            lit(0).cast("long"), col("copies") - 1, lit(copies_per_task).cast("long")
        )
        skewed_df = counts_df.filter(col("copies") > copies_per_task).withColumn(
            "start", explode(chunk_offsets)
        )
        skewed_df = skewed_df.repartition(
            parallelism(self.spark), "start", *self.dataset.columns
        )
        skewed_df = skewed_df.withColumn(
            "copies", least(col("copies") - col("start"), lit(copies_per_task))
        )
        chunks_df = union_by_name(
            [
                counts_df.filter(col("copies") <= copies_per_task),
                skewed_df.drop("start"),
            ]
        )
        restored_df = chunks_df.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
        return with_period_columns(
            restored_df.select(*self.dataset.columns), *divmod(period, 100)
        )

    def _read_sums(
        self, months: Mapping[int, DataFrame], copies: Column
    ) -> dict[int, dict]:
        """Collect ``_checksum_aggregates`` for each non-empty month in ``months``."""
        combined_df = union_by_name(
            df.withColumn("period", lit(period)) for period, df in months.items()
        )
        checksums_df = combined_df.groupBy("period").agg(
            *_checksum_aggregates(fingerprint(self.dataset.columns), copies)
        )
        return {row.period: row.asDict() for row in checksums_df.collect()}

    def _store_differences(
        self, months: Mapping[int, DataFrame]
    ) -> dict[int, Observation]:
        """Write each month's delta against the next, observing every month's ``_checksum_aggregates`` in the same pass."""
        period_pairs = list(pairwise(months))
        observations = {period: Observation() for period in months}
        signed_dfs = []
        for period, df in months.items():
            # A row counts as +1 in its own month's delta and -1 in the previous month's.
            signs = {
                str(older): lit({older: 1, newer: -1}.get(period, 0))
                for older, newer in period_pairs
            }
            # Observed expressions are sent back with every task result, so compute the large hash expression separately.
            hashed_df = df.withColumns(signs).withColumn(
                "_hash", fingerprint(self.dataset.columns)
            )
            signed_dfs.append(
                hashed_df.observe(
                    observations[period], *_checksum_aggregates(col("_hash"), lit(1))
                ).drop("_hash")
            )
        count_columns = [str(older) for older, _ in period_pairs]
        deltas_df = self._net(union_by_name(signed_dfs), count_columns).unpivot(
            list(self.dataset.columns), count_columns, "period", "copies"
        )
        deltas_df = deltas_df.filter("copies != 0").hint("rebalance", "period")
        for older, _ in period_pairs:
            # An empty delta writes nothing, but still needs a partition folder with no stale files from an interrupted run.
            truncate_partition(
                self.spark,
                self._path("differences"),
                {"period": older},
                deltas_df.schema,
            )
            folders.make_folder(self.spark, self._path(f"differences/period={older}"))
        write_partitions(deltas_df, self._path("differences"), ["period"])
        return observations

    def _supersede(self, months: Mapping[int, DataFrame]) -> None:
        """Write each month's delta against the next in ``months``, and verify by checksum that the written files restore it."""
        observations = self._store_differences(months)
        delta_checksums = self._read_sums(
            {older: self._difference(older) for older, _ in pairwise(months)},
            col("copies"),
        )
        # Observations double-count rerun tasks and are missing if no rows are written. Rescan the months only in those cases.
        if not delta_checksums or _find_checksum_mismatches(
            months,
            {period: observation.get for period, observation in observations.items()},
            delta_checksums,
        ):
            if mismatched_periods := _find_checksum_mismatches(
                months, self._read_sums(months, lit(1)), delta_checksums
            ):
                raise RuntimeError(
                    f"{self.dataset.name} of {mismatched_periods[0]} could not be restored, so it is kept whole"
                )

    def _settle(self) -> None:
        """Copy the latest snapshot to its permanent folder, overwriting the full snapshot from an earlier run."""
        period, folder = self._markers()[-1]
        if folder != _LATEST:
            table_writer(self._read(self._path(folder))).save(
                self._path(_LATEST), mode="overwrite"
            )
            self._mark([period], _LATEST)

    def _new_months(
        self, months: Iterable[tuple[int, DataFrame]]
    ) -> dict[int, DataFrame]:
        """Return the ``months`` not yet in the history, projected to the stored columns."""
        # Normalise -0.0 to 0.0: deltas would lose the sign, and it has no meaning for amounts.
        normalised_amounts = {
            name: col(name) + 0.0
            for name, dtype in self.dataset.fields.items()
            if dtype == "double"
        }
        known_periods, new_months = self.periods(), {}
        for period, df in months:
            if period in known_periods:
                continue
            if known_periods and period < known_periods[-1]:
                raise ValueError(
                    f"{period} cannot be added to {self.dataset.name} after {known_periods[-1]}"
                )
            known_periods.append(period)
            new_months[period] = df.select(*self.dataset.columns).withColumns(
                normalised_amounts
            )
        return new_months

    def add(
        self,
        months: Iterable[tuple[int, DataFrame]],
        months_at_once: int = MONTHS_PER_BATCH,
    ) -> None:
        """Append typed snapshots in ascending period order. Months already in the history are skipped, never rewritten.

        Each month is read once. A batch adds up to ``months_at_once`` months and writes only the last as a full snapshot.
        """
        pending_months = self._new_months(months)
        with ExitStack() as previous_cleanup:
            while pending_months:
                previous_snapshot = {
                    period: self._read(self._path(folder))
                    for period, folder in self._markers()[-1:]
                }
                batch = {
                    period: pending_months.pop(period)
                    for period in list(pending_months)[:months_at_once]
                }
                with ExitStack() as batch_cleanup:
                    last_period, snapshot_path = max(
                        batch
                    ), batch_cleanup.enter_context(self._passing_copy())
                    table_writer(batch[last_period]).save(snapshot_path)
                    if previous_snapshot or len(batch) > 1:
                        self._supersede(
                            previous_snapshot
                            | batch
                            | {last_period: self._read(snapshot_path)}
                        )
                    if not pending_months and not folders.exists(
                        self.spark, self._path(_LATEST)
                    ):
                        folders.move(self.spark, snapshot_path, self._path(_LATEST))
                        snapshot_path = self._path(_LATEST)
                    self._mark(batch, snapshot_path)
                    previous_cleanup.close()
                    previous_cleanup.push(batch_cleanup.pop_all())
            if self.periods():
                self._settle()

    def _passing_copy(self) -> AbstractContextManager[str]:
        """Provide a temporary folder for a full snapshot, deleted on exit unless the latest commit marker references it."""

        def is_referenced(path: str) -> bool:
            return path in [self._path(folder) for _, folder in self._markers()[-1:]]

        return folders.scratch_folder(
            self.spark, "copy", f"{self.root}/{self.dataset.name}", is_referenced
        )

    def report(self) -> DataFrame:
        """Report each month's delta size and restored row counts, computed for all months in one aggregation."""
        periods = self.periods()
        count_columns = {
            str(period): when(col("period") == period, col("copies")).otherwise(0)
            for period in periods
        }
        deltas_df = self._net(
            self.steps().withColumns(count_columns), list(count_columns)
        )
        month_structs = (
            struct(
                lit(period).alias("period"),
                col(str(period)).alias("step"),
                expr(
                    " + ".join(f"`{later_period}`" for later_period in periods[index:])
                ).alias("copies"),
            )
            for index, period in enumerate(periods)
        )
        non_null_count = expr(
            " + ".join(f"int(`{name}` IS NOT NULL)" for name in self.dataset.columns)
        )
        metrics = (
            F.sum(greatest("step", lit(0))),
            F.sum(greatest(-col("step"), lit(0))),
            F.sum("copies"),
            count_if(col("copies") > 0),
            F.sum(col("copies") * col("filled")),
        )
        metrics_df = deltas_df.select(
            non_null_count.alias("filled"), inline(array(*month_structs))
        ).groupBy("period")
        metrics_df = metrics_df.agg(
            *(metric.alias(name) for metric, name in zip(metrics, _METRIC_COLUMNS))
        )
        return metrics_df.select(
            lit(self.dataset.name).alias("dataset"), *split_period(), *_METRIC_COLUMNS
        )


def shrink_snapshot_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Append the four large tables' months to a delta-encoded history that stores only the latest snapshot in full.

    By default all ``periods`` of ``source`` are added to the history in ``output``. A month's full snapshot
    there is removed only after its delta is verified to restore it; ``source`` is never modified.
    Returns, per table and month, the rows to add to and remove from the next month to restore it, and
    the restored month's row, distinct row and non-null value counts.
    """
    output = output or folders.new_folder_path(spark, "history")
    registry = (
        Registry(spark, source)
        if periods is None
        else Registry(spark, source).during(periods)
    )

    def update_history(dataset: Dataset) -> list[DataFrame]:
        history = SnapshotHistory(spark, output, dataset)
        snapshot_periods = list_snapshot_periods(registry.table(dataset))
        history.add(
            (period, registry.at(*divmod(period, 100)).table(dataset))
            for period in snapshot_periods
        )
        return [save(history.report())] if history.periods() else []

    report_schema = ", ".join(
        [
            "dataset string, year int, month int",
            *(f"{name} bigint" for name in _METRIC_COLUMNS),
        ]
    )
    reports = (
        report
        for dataset_reports in run_concurrently(spark, update_history, LARGE_DATASETS)
        for report in dataset_reports
    )
    return union_by_name(
        [create_empty_df(spark, StructType.fromDDL(report_schema)), *reports]
    )


def restore_snapshot(
    spark: SparkSession, source: str, name: str, year: int | str, month: int | str
) -> DataFrame:
    """Restore the exact typed rows of table ``name`` for a month, using only the history in ``source``."""
    return SnapshotHistory(spark, source, get_dataset(name)).restore(
        to_period(year, month)
    )
