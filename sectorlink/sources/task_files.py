"""File I/O from within Spark tasks, for formats that Spark has no reader or writer for."""

import os
import posixpath
import uuid
from urllib.parse import quote

from pyarrow import NativeFile, fs


def write_file_atomically(folder_uri: str, name: str, content: bytes) -> None:
    """Write to a hidden temp file and rename it, so that a failed task exposes no partial file."""
    filesystem, root = resolve_filesystem(folder_uri)
    path = f"{root}/{name}"
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and a path within it."""
    scheme, has_scheme, location = uri.partition(":/")
    if not has_scheme:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(location, '/:@=')}"
    )
