"""Tests that small archives are processed in batches but parsed independently. All archives are synthetic."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pyarrow as pa

from firmatlas.sources import tasks, transfers
from tests.building import zipped


def build_download_batch(
    sources: list[bytes | None], **extra_columns: list
) -> pa.RecordBatch:
    errors = pa.array(
        [None if source else "no answer" for source in sources], pa.string()
    )
    return pa.record_batch(
        {
            "archive_id": range(len(sources)),
            "source": sources,
            "error": errors,
            **extra_columns,
        }
    )


def test_small_archives_are_batched_and_parsed_independently():
    rng = random.Random(0)
    tokens = ["a", "é", ";", '"', '""', '"b;\n"', "\n", "\n", "\r\n", "\r"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(2000)]
    batches = list(
        tasks.read_archives(
            [build_download_batch([*map(zipped, texts), b"no ZIP file", None])], 1 << 20
        )
    )
    assert len(batches) == 2
    records, summaries = (batch.to_pylist() for batch in batches)
    per_archive = [
        tasks._parse_block_by_record(text.encode("latin-1")).to_pylist()
        for text in texts
    ]
    expected = [
        (key, number, fields)
        for key, rows in enumerate(per_archive)
        for number, fields in enumerate(rows, 1)
    ]
    assert [
        (row["archive_id"], row["record_number"], row["fields"]) for row in records
    ] == expected
    assert [(row["archive_id"], row["tally"]) for row in summaries] == list(
        enumerate([*map(len, per_archive), 0, 0])
    )
    assert [row["archive_id"] for row in summaries if row["error"]] == [2000, 2001]


def test_small_archives_land_as_separate_files_with_one_report_batch(tmp_path):
    sources = [*(zipped(f"{n};2\n") for n in range(50)), None]
    targets = [
        f"file:{tmp_path}/2024-0{n % 2 + 1}/Socios{n}.zip" for n in range(len(sources))
    ]
    staging_dir = f"file:{tmp_path}/incoming"
    retries = transfers.Retries()
    (report,) = transfers.land(
        [build_download_batch(sources, target=targets)],
        staging_dir,
        transfers.open_url,
        retries,
    )
    *landed, missing = report.to_pylist()
    for row, source, target in zip(landed, sources[:-1], targets[:-1], strict=True):
        assert (row["source"], row["size_bytes"], row["error"]) == (
            target,
            len(source),
            None,
        )
        assert row["sha256"] == hashlib.sha256(source).hexdigest()
        assert Path(target.removeprefix("file:")).read_bytes() == source
    assert missing == {
        "archive_id": 50,
        "source": None,
        "size_bytes": None,
        "sha256": None,
        "error": "no answer",
    }
