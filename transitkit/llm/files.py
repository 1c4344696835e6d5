"""Binary files in any store that Spark tasks share, by path or URI."""

from __future__ import annotations

import re
from typing import BinaryIO

from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:/"):
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return fs.LocalFileSystem(), path


def create(path: str) -> BinaryIO:
    """A new file for writing; its folder is made if need be."""
    store, inner = _located(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def opened(path: str) -> BinaryIO:
    """A file for reading at any position."""
    store, inner = _located(path)
    return store.open_input_file(inner)
