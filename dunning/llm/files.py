"""Files that tasks write and read themselves, on any storage that Arrow can open."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of ``folder`` and its URI. No two tasks or attempts share a name."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    system, path = _locate(uri)
    return system.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local URIs with one slash (file:/x); Arrow wants three.
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
