"""Byte-level file access from inside tasks, for formats that Spark has no reader or writer for."""

from __future__ import annotations

import re
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def generate_unique_filename(suffix: str) -> str:
    """Generate a filename that is unique across tasks and task attempts."""
    return f"{uuid4().hex}{suffix}"


def create(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing under ``dir_uri``, creating the directory if needed."""
    file_system, path = _resolve_filesystem(dir_uri)
    file_system.create_dir(path)
    return file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_random_access(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(dir_uri)
    return file_system.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
