"""Download tests against a fake server that drops connections, ignores Range headers and changes its files."""

from __future__ import annotations

import hashlib
import io
import random
import sys
from urllib.error import HTTPError, URLError

import pytest
from pyspark import cloudpickle

from firmatlas.sources import transfers
from firmatlas.sources.site import download_archives, downloads_from_urls
from firmatlas.sources.transfers import Retries, download, get_status_with_retries

CONTENT = random.Random(1).randbytes(10_000)
NO_WAIT_RETRIES = Retries(attempts=3, first_wait=0)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeResponse(io.BytesIO):
    """HTTP response that returns at most ``arriving`` bytes, then resets or closes the connection."""

    def __init__(
        self, body: bytes, status: int, headers: dict, arriving: int, resets: bool
    ) -> None:
        super().__init__(body[:arriving])
        self.status = status
        self.headers = headers
        self.resets = resets and arriving < len(body)

    def read(self, size: int = -1) -> bytes:
        chunk = super().read(min(size, 700))
        if not chunk and self.resets:
            raise ConnectionResetError("reset by peer")
        return chunk


class FlakyServer:
    """Fake server that returns the next of a file's ``versions`` on each request, then repeats the last one."""

    def __init__(
        self,
        *versions: bytes,
        arriving: list[int],
        ranges=True,
        heeds_if_range=True,
        resets=True,
    ) -> None:
        self.versions = versions
        self.arriving = arriving
        self.requests = []
        self.ranges = ranges
        self.heeds_if_range = heeds_if_range
        self.resets = resets

    def __call__(self, url: str, headers: dict) -> FakeResponse:
        content, limit = (
            seq[min(len(self.requests), len(seq) - 1)]
            for seq in (self.versions, self.arriving)
        )
        self.requests.append(headers)
        etag = f'"{hashlib.sha256(content).hexdigest()[:8]}"'
        if (
            not self.ranges
            or "Range" not in headers
            or self.heeds_if_range
            and headers["If-Range"] != etag
        ):
            return FakeResponse(
                content,
                200,
                {"ETag": etag, "Content-Length": str(len(content))},
                limit,
                self.resets,
            )
        start = int(headers["Range"].removeprefix("bytes=").removesuffix("-"))
        if start >= len(content):
            raise HTTPError(url, 416, "range not satisfiable", {}, None)
        range_headers = {
            "ETag": etag,
            "Content-Range": f"bytes {start}-{len(content) - 1}/{len(content)}",
        }
        return FakeResponse(content[start:], 206, range_headers, limit, self.resets)


@pytest.fixture
def fetch(tmp_path):
    def download_and_read(opener, retries: Retries = NO_WAIT_RETRIES) -> bytes:
        size = download(
            "https://site.example/a.zip", f"file:{tmp_path}/a", opener, retries
        )
        assert size == (tmp_path / "a").stat().st_size
        return (tmp_path / "a").read_bytes()

    return download_and_read


@pytest.mark.parametrize("resets", [True, False])
def test_download_resumes_past_retry_limit_while_making_progress(fetch, resets):
    server = FlakyServer(CONTENT, arriving=[1500], resets=resets)
    assert fetch(server) == CONTENT
    assert [req.get("Range") for req in server.requests] == [
        None,
        *(f"bytes={n}-" for n in range(1500, 10_000, 1500)),
    ]


def test_download_restarts_when_server_ignores_range_header(fetch):
    assert (
        fetch(FlakyServer(CONTENT, arriving=[9000, 100, 10_000], ranges=False))
        == CONTENT
    )


def test_download_retries_when_opener_does_not_accept_headers(fetch):
    server = FlakyServer(CONTENT, arriving=[5000, 10_000])
    assert fetch(lambda url: server(url, {})) == CONTENT


@pytest.mark.parametrize("heeds_if_range", [True, False])
@pytest.mark.parametrize(
    "newer",
    [CONTENT[::-1], CONTENT[:100], CONTENT * 2],
    ids=["same size", "shorter", "longer"],
)
def test_resumed_download_never_mixes_file_versions(fetch, newer, heeds_if_range):
    assert (
        fetch(
            FlakyServer(
                CONTENT, newer, arriving=[4000, 50_000], heeds_if_range=heeds_if_range
            )
        )
        == newer
    )


def test_partial_response_with_wrong_offset_is_not_appended(fetch):
    server = FlakyServer(CONTENT, arriving=[4000, 10_000])
    assert (
        fetch(
            lambda url, headers: server(
                url, headers and {**headers, "Range": "bytes=3000-"}
            )
        )
        == CONTENT
    )


def test_stalled_download_fails_after_max_attempts(fetch):
    server = FlakyServer(CONTENT, arriving=[4000, 0])
    with pytest.raises(ConnectionResetError):
        fetch(server)
    assert len(server.requests) == NO_WAIT_RETRIES.attempts


@pytest.mark.parametrize(
    ("failure", "waits"),
    [
        (HTTPError("", 404, "not found", {}, None), []),
        (HTTPError("", 503, "busy", {}, None), [1, 2, 4]),
        (HTTPError("", 429, "slow down", {"Retry-After": "3"}, None), [3, 3, 3]),
        (HTTPError("", 429, "slow down", {"Retry-After": "9999"}, None), [5, 5, 5]),
        (URLError(TimeoutError()), [1, 2, 4]),
        (URLError(FileNotFoundError()), []),
    ],
)
def test_only_transient_failures_are_retried_with_backoff(
    fetch, monkeypatch, failure, waits
):
    def failing_opener(url: str):
        raise failure

    actual_waits = []
    monkeypatch.setattr(transfers.time, "sleep", actual_waits.append)
    with pytest.raises(URLError):
        fetch(failing_opener, Retries(attempts=4, first_wait=1, longest_wait=5))
    assert actual_waits == waits


@pytest.mark.parametrize(
    ("answers", "status"),
    [([None, 503, 200], 200), ([404], 404), ([503, None, 429], 429)],
)
def test_status_check_retries_while_server_is_unresponsive_or_busy(answers, status):
    assert (
        get_status_with_retries(
            "https://site.example", lambda _: answers.pop(0), NO_WAIT_RETRIES
        )
        == status
    )
    assert not answers


def test_executors_resume_interrupted_download_with_correct_checksum(spark, tmp_path):
    archives_df = spark.createDataFrame(
        [(2024, 3, "Cnaes")], "year int, month int, archive_name string"
    )
    server = FlakyServer(CONTENT, arriving=[3000])
    landed_df = download_archives(
        downloads_from_urls(archives_df, "https://site.example"),
        str(tmp_path),
        opener=server,
        retries=NO_WAIT_RETRIES,
    )
    assert tuple(landed_df.select("size_bytes", "sha256").first()) == (
        10_000,
        hashlib.sha256(CONTENT).hexdigest(),
    )
    assert {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    } == {"Cnaes.zip": CONTENT}
