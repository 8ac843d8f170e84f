"""HTTP operations that Spark tasks run against the download site: status checks, listing and resumable downloads.

Like ``tasks``, this module is pickled by value, so it does not need to be installed on executors.
"""

from __future__ import annotations

import hashlib
import http.client
import inspect
import posixpath
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

from firmatlas.sources.tasks import (
    CHUNK_BYTES,
    Batches,
    append_columns,
    format_error,
    iter_payloads,
    resolve_filesystem,
)

TIMEOUT_SECONDS = 120

# Opens a URL. If it accepts a ``headers`` parameter, interrupted downloads resume with a range request.
Opener = Callable[..., BinaryIO]
StatusOf = Callable[[str], int | None]

# HTTP status codes that indicate a transient failure.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
_DOWNLOAD_RESULT_FIELDS = {
    "source": pa.string(),
    "size_bytes": pa.int64(),
    "sha256": pa.string(),
    "error": pa.string(),
}
_TRANSFER_ERRORS = (OSError, ValueError, http.client.HTTPException)
_ZIP_LINK_PATTERN = re.compile(
    r"""href\s*=\s*["']?(?:[^"'\s>]*/)?([^"'\s>/]+)\.zip["'\s>]""", re.IGNORECASE
)
_CONTENT_RANGE_PATTERN = re.compile(r"bytes ([0-9]+)-[0-9]+/(?:([0-9]+)|\*)")


@dataclass(frozen=True)
class Retries:
    """Retry policy with exponential backoff. ``attempts`` limits consecutive attempts without progress."""

    attempts: int = 4
    first_wait: float = 0.5
    longest_wait: float = 60.0

    def wait(self, failures: int, retry_after: str | None = None) -> None:
        seconds = (
            int(retry_after)
            if (retry_after or "").isdecimal()
            else self.first_wait * 2 ** (failures - 1)
        )
        time.sleep(min(seconds, self.longest_wait))


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *_):
        return None


def head_status(url: str) -> int | None:
    """Return the status code of a HEAD request without following redirects, or None if there is no response."""
    if url.startswith("file:"):
        fs, path = resolve_filesystem(urllib.parse.unquote(url))
        return (
            404 if fs.get_file_info(path).type == pyarrow.fs.FileType.NotFound else 200
        )
    request = urllib.request.Request(url, method="HEAD")
    try:
        with urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=TIMEOUT_SECONDS
        ) as response:
            return response.status
    except urllib.error.HTTPError as response:
        return response.code
    except (OSError, http.client.HTTPException):
        return None


def get_status_with_retries(
    url: str, get_status: StatusOf, retries: Retries
) -> int | None:
    """Return the status code of ``url``, retrying on a missing response or a retryable status."""
    for failures in range(1, retries.attempts):
        if (status := get_status(url)) not in (None, *_RETRYABLE_STATUSES):
            return status
        retries.wait(failures)
    return get_status(url)


def open_url(url: str, headers: Mapping[str, str] | None = None) -> BinaryIO:
    return urllib.request.urlopen(
        urllib.request.Request(url, headers=headers or {}), timeout=TIMEOUT_SECONDS
    )


def list_archives(url: str, opener: Opener) -> list[str]:
    """List the archive names, without ``.zip``, in the directory or on the HTML index page at ``url``.

    Returns an empty list if the listing fails.
    """
    try:
        if url.startswith("file:"):
            fs, path = resolve_filesystem(urllib.parse.unquote(url))
            names = (
                file_info.base_name
                for file_info in fs.get_file_info(pyarrow.fs.FileSelector(path))
            )
            return sorted(
                name.removesuffix(".zip") for name in names if name.endswith(".zip")
            )
        with opener(f"{url}/") as page:
            return sorted(
                {
                    urllib.parse.unquote(name)
                    for name in _ZIP_LINK_PATTERN.findall(page.read().decode("latin-1"))
                }
            )
    except _TRANSFER_ERRORS:
        return []


def _get_header(response: object, name: str) -> str | None:
    return (getattr(response, "headers", None) or {}).get(name)


def _get_strong_validator(response: BinaryIO) -> str | None:
    """Return the ETag, or Last-Modified if it is missing or weak. A weak ETag does not identify an exact version."""
    etag = _get_header(response, "ETag")
    return (
        etag
        if etag and not etag.startswith("W/")
        else _get_header(response, "Last-Modified")
    )


class _ResumableDownload:
    """A download from ``url`` that retains the bytes already received when a request is interrupted."""

    def __init__(
        self, url: str, opener: Opener, new_file: Callable[[], BinaryIO]
    ) -> None:
        self.url = url
        self.opener = opener
        self.new_file = new_file
        self.size = 0
        self.file = self.total = self.validator = None

    def _request(self) -> BinaryIO:
        if "headers" not in inspect.signature(self.opener).parameters:
            return self.opener(self.url)
        range_headers = (
            {"Range": f"bytes={self.size}-", "If-Range": self.validator}
            if self.size
            else {}
        )
        return self.opener(
            self.url,
            headers={name: value for name, value in range_headers.items() if value},
        )

    def _accept(self, response: BinaryIO) -> None:
        """Restart on a full response; accept a partial one only if it resumes the same file at the current offset."""
        if getattr(response, "status", None) != 206:
            length = _get_header(response, "Content-Length")
            self.total, self.validator = (
                int(length) if length else None
            ), _get_strong_validator(response)
            self.file, self.size = self.new_file(), 0
            return
        range_match = _CONTENT_RANGE_PATTERN.fullmatch(
            _get_header(response, "Content-Range") or ""
        )
        total = int(range_match[2]) if range_match and range_match[2] else self.total
        is_same_file = self.total in (None, total) and _get_strong_validator(
            response
        ) in (None, self.validator)
        if not (range_match and 0 < self.size == int(range_match[1]) and is_same_file):
            self.size = 0
            raise http.client.HTTPException(
                "the site sent a part that does not continue the download"
            )
        self.total = total

    def proceed(self) -> None:
        """Make one download attempt, and raise if the file is still incomplete."""
        try:
            response = self._request()
        except urllib.error.HTTPError as exc:
            if exc.code != 416 or not self.size:
                raise
            self.size = 0
            response = self._request()
        with response as body:
            self._accept(body)
            while chunk := body.read(CHUNK_BYTES):
                self.file.write(chunk)
                self.size += len(chunk)
            # HTTPResponse.length counts the bytes declared in Content-Length that were not received.
            if missing_bytes := getattr(body, "length", None) or max(
                (self.total or 0) - self.size, 0
            ):
                raise http.client.IncompleteRead(b"", missing_bytes)


def _is_retryable(exc: Exception) -> bool:
    if isinstance(exc, urllib.error.HTTPError):
        return exc.code in _RETRYABLE_STATUSES
    return not isinstance(
        getattr(exc, "reason", exc), (ValueError, FileNotFoundError, PermissionError)
    )


def download(
    url: str, destination: str, opener: Opener = open_url, retries: Retries = Retries()
) -> int:
    """Download ``url`` to ``destination``, resuming after interruptions, and return the number of bytes received.

    A retry requests only the remaining bytes. The download restarts if the server ignores the range
    or the file has changed. Non-retryable errors such as 404 are raised immediately.
    """
    fs, path = resolve_filesystem(destination)
    with ExitStack() as stack:

        def reopen_output() -> BinaryIO:
            stack.close()
            return stack.enter_context(fs.open_output_stream(path, compression=None))

        transfer, max_offset, failures = (
            _ResumableDownload(url, opener, reopen_output),
            0,
            0,
        )
        while True:
            try:
                transfer.proceed()
                return transfer.size
            except _TRANSFER_ERRORS as exc:
                failures = 1 if transfer.size > max_offset else failures + 1
                max_offset = max(max_offset, transfer.size)
                if failures >= retries.attempts or not _is_retryable(exc):
                    raise
                retries.wait(failures, _get_header(exc, "Retry-After"))


def _ensure_parent_dir(location: str, created_dirs: set[str]) -> None:
    if (parent := posixpath.dirname(location)) not in created_dirs:
        fs, path = resolve_filesystem(location)
        fs.create_dir(posixpath.dirname(path))
        created_dirs.add(parent)


def _copy_atomically(
    source: bytes | str,
    incoming: str,
    destination: str,
    opener: Opener,
    retries: Retries,
    created_dirs: set[str],
) -> tuple[int, str]:
    """Write ``source`` to a temporary file, verify its size and move it into place. Return its size and SHA-256."""
    temp_location = f"{incoming}/{uuid.uuid4().hex}"
    (fs, path), temp_path = (
        resolve_filesystem(destination),
        resolve_filesystem(temp_location)[1],
    )
    _ensure_parent_dir(temp_location, created_dirs)
    if isinstance(source, bytes):
        with fs.open_output_stream(temp_path, compression=None) as file:
            bytes_received = file.write(source)
    else:
        bytes_received = download(source, temp_location, opener, retries)
    digest, size = hashlib.sha256(), 0
    with fs.open_input_stream(temp_path, compression=None) as file:
        while chunk := file.read(CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
    if size != bytes_received:
        raise OSError(f"{size} bytes were stored of {bytes_received} received")
    _ensure_parent_dir(destination, created_dirs)
    fs.move(temp_path, path)
    return size, digest.hexdigest()


def land(
    batches: Batches, incoming: str, opener: Opener, retries: Retries
) -> Iterator[pa.RecordBatch]:
    """Copy each ``source`` (bytes or a URL) to its ``target`` and report its size and checksum, or the error."""
    # Use one staging directory per task to avoid lock contention on a shared directory.
    incoming, created_dirs = f"{incoming}/{uuid.uuid4().hex}", set()

    def copy_file(source: bytes | str | None, target: str, error: str | None) -> dict:
        if error is not None:
            return {"error": error}
        try:
            size, digest = _copy_atomically(
                source, incoming, target, opener, retries, created_dirs
            )
        except _TRANSFER_ERRORS as exc:
            return {"error": format_error(exc)}
        return {"source": target, "size_bytes": size, "sha256": digest}

    for batch in batches:
        results = [
            copy_file(*row) for row in iter_payloads(batch, "source", "target", "error")
        ]
        columns = {
            name: pa.array([row.get(name) for row in results], dtype)
            for name, dtype in _DOWNLOAD_RESULT_FIELDS.items()
        }
        yield append_columns(
            batch.drop_columns(["source", "target", "error"]), **columns
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
