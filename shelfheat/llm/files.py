"""Binary files that executors write and read on the storage all of them share."""

from __future__ import annotations

import posixpath
import re

import pyarrow.fs


def located(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The storage of ``path``, any that Arrow knows, and the path's name there."""
    uri = path if re.match(r"[a-zA-Z][\w+.-]*:", path) else f"file://{path}"
    # A URI of the local file system may also have a single slash.
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def open_file(path: str, mode: str):
    """A binary file of any storage that Arrow knows, opened to read ('rb') or write ('wb')."""
    files, name = located(path)
    if mode == "rb":
        return files.open_input_file(name)
    files.create_dir(posixpath.dirname(name), recursive=True)
    return files.open_output_stream(name, compression=None)
