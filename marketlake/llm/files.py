"""File I/O for tasks on storage shared by all executors, for formats that Spark has no writer for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(location: str) -> pa.NativeFile:
    """Open a seekable input file at a fully qualified Hadoop path."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename it on success. A failed or duplicate task leaves at most a hidden temp file."""
    filesystem, path = _resolve(location)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@"))
