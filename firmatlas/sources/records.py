"""Read records from zipped or uncompressed registry files: Latin-1, headerless and ``;``-delimited.

A ZIP member is not splittable by byte offset, so one task per archive only splits the text into
record-aligned blocks. A shuffle then distributes the blocks for the expensive work: parsing,
validation, casting and writing. Uncompressed files are read in parallel without shuffling their text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    format_string,
    last,
    lead,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from firmatlas.catalog import Dataset
from firmatlas.functions.parsing import normalize_nulls, split_fields_to_columns
from firmatlas.session import parallelism
from firmatlas.sources import folders, tasks
from firmatlas.sources.landing import parse_folder_period
from firmatlas.sources.tables import create_empty_df

BLOCK_BYTES = 4 << 20
SPLIT_BYTES = 16 << 20
# Used when a block's records are returned as a single value, which is several times larger than the raw text.
SMALL_BLOCK_BYTES = 1 << 20
# Shuffle adjacent blocks to the same partition to avoid small output files. Groups grow from
# 1 block to 64, so that both modest and very large files are distributed well.
_BLOCK_GROUP_SQL = (
    "bigint(2 * sqrt(least(block, 4096))) + greatest(block - 4096, 0) div 64"
)

_BLOCK_SCHEMA = (
    "block bigint, first_record bigint, text binary, seconds double, error string"
)
_PARSE_STATE_SCHEMA = "struct<start: bigint, records: bigint, open: boolean>"
_RECORD_SCHEMA = "record_number bigint, fields array<string>, tally bigint, seconds double, error string"

# Matches a file directly under a folder such as 2024-03, or the Spark partition form snapshot=2024-03.
_MONTH_FOLDER_PATTERN = r"[/=]([0-9]{4})-([0-9]{2})/[^/]*\z"


def build_output_schema(files: DataFrame, extra_ddl: str) -> str:
    """Build a task's output schema: the input columns except ``source`` and ``error``, followed by ``extra_ddl``."""
    return ", ".join(
        [
            *(
                f"`{name}` {dtype}"
                for name, dtype in files.dtypes
                if name not in ("source", "error")
            ),
            extra_ddl,
        ]
    )


def repartition_files(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition the files, by default across all cores, regardless of how few splits the input table has."""
    num_partitions = num_partitions or parallelism(files.sparkSession)
    if dict(files.dtypes)["source"] == "binary":
        # Round-robin partitioning would sort the rows first, including their binary content.
        return files.repartition(
            num_partitions, *(name for name in files.columns if name != "source")
        )
    return files.repartition(num_partitions)


def scan_records(
    files: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    check_first: bool = True,
    whole_in_tasks: int | None = None,
) -> DataFrame:
    """Expand each row's ``source``, the bytes or path of a ZIP file, into one row per record.

    Other columns are passed through, alongside ``record_number`` and the ``fields`` array. Each file
    also emits at least one status row with null ``fields``, holding a record count (``tally``), the
    elapsed ``seconds`` and an ``error``: either the read failure or the upstream error that accompanied
    a null ``source``. An unreadable archive produces no records.

    Callers that already check every archive's errors can disable ``check_first`` to avoid decompressing twice.
    If all files are small, set ``whole_in_tasks`` to a task count to read each file whole without shuffling text.
    """
    if "error" not in files.columns:
        files = files.withColumn("error", lit(None).cast("string"))
    passthrough_columns = [
        name for name in files.columns if name not in ("source", "error")
    ]
    options = {"block_bytes": block_bytes, "check_first": check_first}
    schema = build_output_schema(files, _RECORD_SCHEMA)
    if whole_in_tasks:
        return repartition_files(files, whole_in_tasks).mapInArrow(
            partial(tasks.read_archives, **options), schema
        )
    blocks = repartition_files(files).mapInArrow(
        partial(tasks.cut_blocks, **options), build_output_schema(files, _BLOCK_SCHEMA)
    )
    shuffled_blocks = blocks.repartition(
        parallelism(files.sparkSession), *passthrough_columns, expr(_BLOCK_GROUP_SQL)
    ).drop("block")
    return shuffled_blocks.mapInArrow(tasks.parse_blocks, schema)


def scan_zip_files(files: DataFrame, block_bytes: int = SMALL_BLOCK_BYTES) -> DataFrame:
    """Expand each row's ``source``, the path of a ZIP file, into ``record_number`` and the ``fields`` array.

    Other columns are passed through, and downstream filters on them are pushed down, so excluded
    archives are never opened. ``mapInArrow`` blocks predicate pushdown, so unlike ``scan_records`` this plan
    uses only column functions, generators and shuffles. An unreadable archive or a null ``source`` produces
    no rows. The scan fails if a file is missing or its uncompressed size changes during the scan.
    """
    passthrough_columns = [name for name in files.columns if name != "source"]
    files_with_size = repartition_files(files).withColumn(
        "_size", arrow_udf(tasks.text_sizes, "bigint")("source")
    )
    block_indices = files_with_size.withColumn(
        "block", explode(sequence(lit(0), expr(f"_size DIV {block_bytes}")))
    )
    block_spec = struct(
        "source",
        col("_size").alias("size"),
        lit(block_bytes).alias("block_bytes"),
        "block",
    )
    blocks = block_indices.withColumn(
        "_cut",
        arrow_udf(tasks.blocks_at, "first_record bigint, text binary")(block_spec),
    )
    shuffled_blocks = blocks.repartition(
        parallelism(files.sparkSession), "source", expr(_BLOCK_GROUP_SQL)
    )
    parsed = arrow_udf(tasks.block_records, "array<array<string>>")("_cut.text")
    records = shuffled_blocks.select(
        *passthrough_columns, "_cut.first_record", parsed.alias("_records")
    )
    # Without the coalesce, Spark would infer a size filter on the column and parse every block again to evaluate it.
    exploded = posexplode(coalesce("_records", array())).alias("_position", "fields")
    records = records.select(*passthrough_columns, "first_record", exploded)
    return records.select(
        *passthrough_columns,
        expr("first_record + _position").alias("record_number"),
        "fields",
    )


def split_into_record_ranges(
    files: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split each uncompressed ``source`` of ``length`` bytes into record-aligned ranges of about ``split_bytes``.

    Returns the other columns plus ``start``, ``stop`` and the ``first_record`` number.

    A line may start at a record boundary or inside a quoted field, depending on the preceding text,
    so all splits are speculatively parsed in parallel for both quote states. A split either ends in
    the same state regardless of its initial state, or propagates that state, possibly inverted. A
    running sum over one metadata row per split then selects the correct parse for each.
    """
    split_indices = sequence(lit(0), expr(f"greatest(length - 1, 0) DIV {split_bytes}"))
    splits = files.withColumn("split", explode(split_indices)).repartition(
        parallelism(files.sparkSession)
    )
    schema = f"{splits.schema.toDDL()}, outside {_PARSE_STATE_SCHEMA}, inside {_PARSE_STATE_SCHEMA}"
    splits = splits.mapInArrow(
        partial(tasks.probe_splits, split_bytes=split_bytes), schema
    )

    file_window = Window.partitionBy("source").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn(
        "reversals",
        count_if(expr("outside.open AND NOT inside.open")).over(preceding_window),
    )
    resolved_state = expr(
        "CASE WHEN outside.open = inside.open THEN int(outside.open) + reversals END"
    )
    splits = splits.withColumn(
        "quoted",
        (
            coalesce(
                last(resolved_state, ignorenulls=True).over(preceding_window), lit(0)
            )
            + col("reversals")
        )
        % 2,
    )
    splits = splits.withColumn("reading", expr("if(quoted = 1, inside, outside)"))
    prior_record_count = coalesce(
        F.sum("reading.records").over(preceding_window), lit(0)
    )
    ranges = splits.withColumns(
        {
            "start": col("reading.start"),
            "first_record": prior_record_count + col("quoted") + 1,
        }
    )
    ranges = ranges.filter("start IS NOT NULL").withColumn(
        "stop", coalesce(lead("start").over(file_window), "length")
    )
    return (
        ranges.filter("start < stop")
        .select(*files.columns, "start", "stop", "first_record")
        .drop("length")
    )


def scan_plain_records(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Expand each row's ``source``, the path of an uncompressed file of ``length`` bytes, into one row per record.

    Other columns are passed through, alongside ``record_number`` and the ``fields`` array.
    """
    ranges = split_into_record_ranges(files, split_bytes).repartition(
        parallelism(files.sparkSession)
    )
    schema = build_output_schema(
        files.drop("length"), "record_number bigint, fields array<string>"
    )
    return ranges.mapInArrow(
        partial(tasks.read_ranges, block_bytes=BLOCK_BYTES), schema
    )


def filter_record_rows(scanned: DataFrame) -> DataFrame:
    return scanned.filter("fields IS NOT NULL").drop("tally", "seconds", "error")


def has_surplus(num_fields: int | Column) -> Column:
    """Return whether a record has a non-empty field beyond the first ``num_fields``."""
    extra_fields = F.slice("fields", lit(num_fields) + 1, size("fields"))
    return (size("fields") > num_fields) & (array_join(extra_fields, "") != "")


def parse_monthly_paths(listing: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``year``, ``month``, ``source`` and ``extra_columns`` for each ``path`` in a ``yyyy-MM`` folder."""
    return listing.filter(col("path").rlike(_MONTH_FOLDER_PATTERN)).select(
        regexp_extract("path", _MONTH_FOLDER_PATTERN, 1).cast("int").alias("year"),
        regexp_extract("path", _MONTH_FOLDER_PATTERN, 2).cast("int").alias("month"),
        col("path").alias("source"),
        *extra_columns,
    )


def _listing(
    spark: SparkSession, folder: str, pattern: str, periods: Sequence[int] | None = None
) -> DataFrame:
    if periods is None:
        roots = [folder] if folders.exists(spark, folder) else []
    else:
        roots = [
            f"{folder}/{name}"
            for name in folders.list_names(spark, folder)
            if parse_folder_period(name) in periods
        ]
    if not roots:
        return create_empty_df(spark, StructType.fromDDL("path string, length bigint"))
    return (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(roots)
    )


def list_monthly_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """List files in the ``yyyy-MM`` folders under ``folder``, optionally limited to ``periods``, without reading them."""
    return parse_monthly_paths(_listing(spark, folder, pattern, periods))


def read_delimited(
    spark: SparkSession,
    folder: str,
    dataset: Dataset,
    pattern: str = "*",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read uncompressed extracts in ``<folder>/<yyyy>-<MM>/`` as string columns, with missing values as null.

    Spark's CSV reader infers one line ending per file and rewrites it inside quotes, so it cannot
    preserve every value exactly. It also reads a file with quoted line breaks in a single task.
    Here ``split_bytes`` controls task size and never affects the result. A non-empty extra field fails the read.
    """
    records = scan_plain_records(
        parse_monthly_paths(_listing(spark, folder, pattern), "length"), split_bytes
    )
    error_message = format_string(
        f"record %d of a {dataset.name} file of %d-%02d has surplus fields",
        "record_number",
        "year",
        "month",
    )
    validated_fields = when(
        has_surplus(len(dataset.fields)), raise_error(error_message)
    ).otherwise(col("fields"))
    records = records.withColumn("fields", validated_fields)
    return normalize_nulls(
        split_fields_to_columns(records, dataset, "year", "month"), dataset
    )
