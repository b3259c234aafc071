"""Files in the folder that all executors share, opened from tasks."""

from __future__ import annotations

import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create_file(folder: str, name: str):
    """(full name, writable stream) of a new file; every attempt of a task gets its own."""
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def read_range(uri: str, start: int, length: int) -> bytes:
    """Bytes from the middle of a file."""
    system, path = _open(uri)
    with system.open_input_file(path) as file:
        return file.read_at(length, start)


def file_size(uri: str) -> int:
    system, path = _open(uri)
    return system.get_file_info(path).size


def map_file(uri: str) -> np.ndarray:
    """The bytes of a file, memory-mapped; one in a remote store is first copied to a nameless local file."""
    system, path = _open(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    local = tempfile.TemporaryFile()
    with system.open_input_stream(path, compression=None) as source:
        shutil.copyfileobj(source, local, 1 << 20)
    local.flush()
    return np.memmap(local, np.uint8, "r")
