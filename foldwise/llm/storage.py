"""Read and write custom-format files from Spark tasks on any file system that PyArrow supports.

Each run writes its files to a new subdirectory and then commits a manifest through Spark. Readers use the latest
manifest, so a lost executor or a cancelled job never exposes partial output.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from foldwise.sources import files
from foldwise.sources.store import Store

MANIFEST = "manifest"


def new_run_name() -> str:
    return f"files-{uuid.uuid4().hex}"


def get_store_uri(store: Store) -> str:
    """Return the store's directory as a fully qualified URI that resolves identically on every executor."""
    return quote(files.qualify_path(store.spark, store.folder), safe=":/@")


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task attempts cannot interleave their writes."""
    file_system, path = fs.FileSystem.from_uri(uri)
    directory, filename = posixpath.split(path)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
