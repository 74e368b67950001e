"""Numpy arrays in a folder that all executors share, memory-mapped for reading."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name in one step, so a repeated task replaces it by the same bytes."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        out.write(np.ascontiguousarray(values).data)
    system.move(unfinished, f"{path}/{name}")


def map_array(folder: str, name: str, kind: type) -> np.ndarray:
    """Memory-map an array.  From a remote store it is first copied to an unnamed local file."""
    system, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if system.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as local, system.open_input_stream(path) as source:
        while block := source.read(16 << 20):
            local.write(block)
        local.flush()
        return np.memmap(local, kind, "r")
