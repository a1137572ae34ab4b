"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def write_file(path: str, *blocks: bytes | np.ndarray) -> None:
    """Write a file whole or not at all, so a repeated task leaves one good copy."""
    store, name = file_system(path)
    part = f"{name}.{uuid.uuid4().hex[:8]}"
    with store.open_output_stream(part) as out:
        for block in blocks:
            out.write(memoryview(block).cast("B"))
    store.move(part, name)


def map_array(path: str, kind: type) -> np.ndarray:
    """An array in a file: mapped into memory where the folder is mounted, else read."""
    store, name = file_system(path)
    size = store.get_file_info(name).size
    if not size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, dtype=kind, mode="r")
    with store.open_input_file(name) as data:
        return np.frombuffer(data.read(), kind)
