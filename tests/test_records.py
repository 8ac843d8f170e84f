"""Test reading records from ZIP archives and plain-text files. All corrupt input here is synthetic."""

from __future__ import annotations

import random
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from firmatlas.catalog import ACTIVITIES, DATASETS
from firmatlas.plans.ingest.inspection import (
    archive_records_scan,
    archive_validation_report,
    landed_records_scan,
)
from firmatlas.plans.ingest.planning import fetch_archives
from firmatlas.plans.ingest.steps import records_with_column_names
from firmatlas.session import parallelism
from firmatlas.sources import tasks
from firmatlas.sources.records import (
    filter_record_rows,
    read_delimited,
    scan_plain_records,
    scan_records,
)
from firmatlas.sources.site import ARCHIVE_KEY, dataset_name_column
from tests.building import zipped
from tests.comparing import assert_same_rows
from tests.naive import load_reference_archives, split_records


def scan_in_process(content: bytes, block_bytes: int) -> list[dict]:
    batch = pa.record_batch(
        {"id": [1], "source": [content], "error": pa.array([None], pa.string())}
    )
    return [
        row
        for parsed in tasks.parse_blocks(tasks.cut_blocks([batch], block_bytes))
        for row in parsed.to_pylist()
    ]


@given(st.text('a;"\r\n\\ \x00\x85é', max_size=60), st.integers(1, 40))
@settings(max_examples=1500, deadline=None, database=None)
def test_parsed_records_are_independent_of_block_size(text, block_bytes):
    actual = [
        (row["record_number"], row["fields"])
        for row in scan_in_process(zipped(text), block_bytes)
        if row["fields"]
    ]
    assert actual == list(enumerate(split_records(text), start=1))


@given(
    st.lists(
        st.lists(
            st.text(st.characters(max_codepoint=255), max_size=8),
            min_size=1,
            max_size=5,
        ),
        max_size=8,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_quoted_records_round_trip(records):
    text = "\r\n".join(
        ";".join('"' + field.replace('"', '""') + '"' for field in record)
        for record in records
    )
    assert [
        row["fields"] for row in scan_in_process(zipped(text), 16) if row["fields"]
    ] == records


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_or_truncated_archive_yields_all_records_or_none(method):
    text = "1;AÇÃO\n" * 30
    valid_zip = zipped(text, method=method)
    for offset in range(len(valid_zip)):
        corrupt_zip = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 0xFF])
            + valid_zip[offset + 1 :]
        )
        for content in (corrupt_zip, valid_zip[:offset]):
            rows = scan_in_process(content, 16)
            records = [row["fields"] for row in rows if row["fields"]]
            assert records == (
                [] if any(row["error"] for row in rows) else split_records(text)
            )


@pytest.mark.parametrize("check_first", [True, False])
def test_oversized_record_fails_only_its_own_archive(monkeypatch, check_first):
    monkeypatch.setattr(tasks, "MAX_RECORD_BYTES", 100)
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 16)
    sources = [zipped('1;fine\n2;"' + "x\n" * 200), zipped("3;sound\n" * 50)]
    batch = pa.record_batch(
        {"id": [1, 2], "source": sources, "error": pa.nulls(2, pa.string())}
    )
    rows = pa.Table.from_batches(
        tasks.parse_blocks(tasks.cut_blocks([batch], 16, check_first))
    ).to_pylist()
    assert [(row["id"], row["error"][:14]) for row in rows if row["error"]] == [
        (1, "OverlongRecord")
    ]
    assert [row["id"] for row in rows if row["fields"]] == [1] * (not check_first) + [
        2
    ] * 50


@given(
    st.lists(
        st.sampled_from(['"a;\n"', '"é""x"', '""', "b", ";", "\n", "\r\n", "\r"]),
        max_size=20,
    ).map("".join)
)
@settings(max_examples=1500, deadline=None, database=None)
def test_vectorized_parser_matches_reference_parser(text):
    parsed = tasks._parse_block_vectorized(text.encode("latin-1"))
    assert parsed is not None or '"' in text
    assert parsed is None or parsed.to_pylist() == split_records(text)


def test_large_archive_is_parsed_in_parallel(spark):
    text = "".join(
        f'{number};"line\n{number * 7919 % 1009}"\n' for number in range(20_000)
    )
    files_df = spark.createDataFrame(
        [(1, zipped(text))], "archive_id int, source binary"
    )
    rows = (
        filter_record_rows(scan_records(files_df, block_bytes=512))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.record_number, row.fields) for row in rows) == list(
        enumerate(split_records(text), start=1)
    )
    assert len({row.task for row in rows}) >= min(parallelism(spark), 5)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_scans_and_validation_report_match_reference_reader(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    archives = load_reference_archives(source)
    records = [
        (archive, record_number, fields)
        for archive in archives
        for record_number, fields in enumerate(archive.records or [], start=1)
    ]

    assert_same_rows(
        archive_records_scan(spark, source),
        [(archive.archive_id, *record) for archive, *record in records],
    )
    fetch_archives(spark, source, str(tmp_path))
    assert_same_rows(
        landed_records_scan(spark, str(tmp_path)),
        [(*archive.key, *record) for archive, *record in records],
    )
    assert_same_rows(
        archive_validation_report(spark, source),
        [
            (archive.archive_id, *archive.key, archive.verdict(), *archive.counts())
            for archive in archives
        ],
    )
    records_df = records_with_column_names(spark, source)
    for dataset in DATASETS:
        assert_same_rows(
            records_df.filter(records_df.dataset == dataset.name).select(
                *dataset.columns, *ARCHIVE_KEY, "record_number"
            ),
            [
                (*fields, *archive.key, record_number)
                for archive in archives
                if archive.dataset is dataset and archive.records
                for record_number, fields in enumerate(archive.padded(), start=1)
            ],
        )


def test_scan_prunes_archives_by_month_and_dataset(spark, tmp_path):
    for path in ("2024-03/Cnaes", "2024-03/Socios0", "2024-04/Cnaes"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / f"{path}.zip").write_bytes(zipped(path))
    records_df = landed_records_scan(spark, str(tmp_path), [202403, 202405]).filter(
        dataset_name_column() == "cnaes"
    )
    assert [row.fields for row in records_df.collect()] == [["2024-03/Cnaes"]]
    assert {path.split("/")[-2] for path in records_df.inputFiles()} == {"2024-03"}
    plan = records_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("ArrowEvalPython") < plan.index("Cnaes[0-9]")


def test_read_delimited_preserves_values_and_infers_month_from_directory(
    spark, tmp_path
):
    root = tmp_path / "a b+c%20"
    texts = {
        "2024-03": '"01";"A\rB\r\nC\n"\n\n02;NA\r\n"03"',
        "2023-12": '"q""q";"S\\"\r\n"";" Ç "\r\n',
        "notes": "no;month",
    }
    for folder, text in texts.items():
        (root / folder).mkdir(parents=True)
        (root / folder / "part 1.txt").write_bytes(text.encode("latin-1"))
    assert_same_rows(
        read_delimited(spark, str(root), ACTIVITIES),
        [
            ("01", "A\rB\r\nC\n", 2024, 3),
            ("02", None, 2024, 3),
            ("03", None, 2024, 3),
            ('q"q', "S\\", 2023, 12),
            (None, " Ç ", 2023, 12),
        ],
    )


def write_plain_files(spark, output_dir, texts: list[str]):
    for file_id, text in enumerate(texts):
        (output_dir / str(file_id)).write_bytes(text.encode("latin-1"))
    rows = [
        (file_id, f"file:{output_dir}/{file_id}", len(text))
        for file_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "file int, source string, length bigint")


@pytest.mark.parametrize("split_bytes", [1, 7, 30])
def test_plain_text_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    alphabet = 'a;;"""\r\n\n\né'
    max_length = 12 * split_bytes + 20
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length))) for _ in range(120)
    ]
    texts += [
        "",
        "\n",
        '"',
        '"\n' * 40,
        '"a\n' + "b;c\n" * 30 + '";d\ne',
        "no line feed " * 9,
    ]
    assert_same_rows(
        scan_plain_records(write_plain_files(spark, tmp_path, texts), split_bytes),
        [
            (file_id, *record)
            for file_id, text in enumerate(texts)
            for record in enumerate(split_records(text), start=1)
        ],
    )


def test_large_plain_file_is_read_in_parallel(spark, tmp_path):
    text = "".join(
        f'{number};"line\n{number * 7919 % 1009}"\n' for number in range(20_000)
    )
    records_df = scan_plain_records(
        write_plain_files(spark, tmp_path, [text]), split_bytes=4096
    )
    rows = records_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.record_number, row.fields) for row in rows) == list(
        enumerate(split_records(text), start=1)
    )
    assert len({row.task for row in rows}) == parallelism(spark)


def test_read_delimited_raises_on_extra_fields(spark, tmp_path):
    (tmp_path / "2024-03").mkdir()
    (tmp_path / "2024-03" / "codes").write_text("1;one;\n2;two;surplus\n")
    with pytest.raises(
        Exception, match="record 2 of a cnaes file of 2024-03 has surplus fields"
    ):
        read_delimited(spark, str(tmp_path), ACTIVITIES).collect()
