"""Binary files that tasks write to, and read from, the folder all executors share.

Every attempt of a task writes under a name of its own, and only the names
that a finished job returns count. A lost executor or a repeated task so
leaves at most an unused file.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, suffix: str):
    """(URI, output stream) of a new file in ``folder``."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, store.open_output_stream(path, compression=None)


def open_stream(uri: str):
    """Sequential, buffered reading."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)


def open_random(uri: str):
    """Reading at chosen positions."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
