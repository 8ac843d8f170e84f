"""Naive character-by-character archive parser, used as a reference implementation for testing the loaders."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from firmatlas.catalog import DATASETS, NULL_TOKENS, Dataset
from tests.building import read_rows


def split_records(text: str) -> list[list[str]]:
    records = []
    fields = []
    field = ""
    in_quotes = False
    at_field_start = True
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        position += 1
        if in_quotes:
            in_quotes = char != '"' or pair == '""'
            field += char * in_quotes
            position += pair == '""'
        elif char == '"' and at_field_start:
            in_quotes, at_field_start = True, False
        elif char == ";":
            fields = [*fields, field]
            field = ""
            at_field_start = True
        elif char == "\n" or pair == "\r\n":
            position += pair == "\r\n"
            records += [[*fields, field]] if fields or not at_field_start else []
            fields, field, at_field_start = [], "", True
        else:
            field, at_field_start = field + char, False
    return records + ([[*fields, field]] if fields or not at_field_start else [])


def typed(value: str | None, kind: str):
    if value in (None, "", *NULL_TOKENS):
        return None
    if kind == "double":
        return (
            float(value.replace(",", "."))
            if re.fullmatch("[+-]?[0-9]+([.,][0-9]+)?", value)
            else None
        )
    if kind == "date":
        try:
            parsed = (
                date(int(value[:4]), int(value[4:6]), int(value[6:]))
                if re.fullmatch("[0-9]{8}", value)
                else None
            )
        except ValueError:
            return None
        return (
            parsed
            if parsed and date(1677, 9, 22) <= parsed <= date(2262, 4, 11)
            else None
        )
    return value


@dataclass
class Archive:
    archive_id: int
    year: int
    month: int
    archive_name: str
    dataset: Dataset | None
    fetched: bool
    records: list[list[str]] | None

    @property
    def key(self) -> tuple:
        return self.year, self.month, self.archive_name

    def padded(self) -> list[list[str | None]]:
        num_fields = len(self.dataset.fields)
        return [(record + [None] * num_fields)[:num_fields] for record in self.records]

    def counts(self) -> tuple:
        if self.dataset is None or self.records is None:
            return (None,) * 4
        dtypes = list(self.dataset.fields.values())
        return (
            len(self.records),
            sum(len(record) < len(dtypes) for record in self.records),
            sum(any(record[len(dtypes) :]) for record in self.records),
            sum(
                dtype == "double"
                and typed(value, "string") is not None
                and typed(value, dtype) is None
                for record in self.records
                for value, dtype in zip(record, dtypes)
            ),
        )

    def verdict(self) -> str:
        _, _, surplus_field_rows, bad_amounts = self.counts()
        failure_checks = {
            "no_dataset": self.dataset is None,
            "not_fetched": not self.fetched,
            "unreadable": self.records is None,
            "surplus_fields": surplus_field_rows,
            "bad_amount": bad_amounts,
        }
        return next(
            (reason for reason, failed in failure_checks.items() if failed), "valid"
        )

    def rows(self) -> list[tuple]:
        """Return the typed rows the loader should write, or an empty list if the archive is invalid."""
        if self.verdict() != "valid":
            return []
        return [
            (*map(typed, record, self.dataset.fields.values()), self.year, self.month)
            for record in self.padded()
        ]


def _records(content: bytes) -> list[list[str]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return split_records(archive.read(archive.infolist()[0]).decode("latin-1"))
    except (zipfile.BadZipFile, zlib.error, IndexError):
        return None


def load_reference_archives(folder: str) -> list[Archive]:
    datasets_by_stem = {dataset.stem: dataset for dataset in DATASETS}
    return [
        Archive(
            row["archive_id"],
            row["year"],
            row["month"],
            row["archive_name"],
            datasets_by_stem.get(row["archive_name"].rstrip("0123456789")),
            fetched := row["http_status"] == 200 and row["content"] is not None,
            _records(row["content"]) if fetched else None,
        )
        for row in read_rows(folder, "source_archives")
    ]


def expected_table_rows(archives: list[Archive], dataset: Dataset) -> list[tuple]:
    return [
        row
        for archive in archives
        if archive.dataset is dataset
        for row in archive.rows()
    ]


def expected_ingest_status(archives: list[Archive]) -> list[tuple]:
    """Return the counts of valid archives, invalid archives and loaded rows for each dataset and month."""
    archives_by_partition = defaultdict(list)
    for archive in archives:
        if archive.dataset:
            archives_by_partition[
                archive.dataset.name, archive.year, archive.month
            ].append(archive)
    status_rows = []
    for key, group in archives_by_partition.items():
        num_valid = sum(archive.verdict() == "valid" for archive in group)
        status_rows.append(
            (
                *key,
                num_valid,
                len(group) - num_valid,
                sum(len(archive.rows()) for archive in group),
            )
        )
    return status_rows
