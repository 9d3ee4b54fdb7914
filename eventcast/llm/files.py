"""Binary files on whatever storage a Spark job's folders lie in, from Python tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as URI or path."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_new(folder: str, suffix: str, chunks) -> str:
    """Write chunks of bytes to a new file of unique name and return the name.

    A repeated task writes another file, and only names that a finished task
    returned are ever read.
    """
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
    return name


def open_file(folder: str, name: str):
    system, path = storage(folder)
    return system.open_input_file(f"{path}/{name}")
