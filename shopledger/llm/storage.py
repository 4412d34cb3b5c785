"""Files that tasks write themselves, in a folder every node can reach.

Spark has no writer for custom binary formats, so tasks write such files through
Arrow's file systems (local or mounted folders, HDFS, S3).  A file appears under
its final name only when it is complete; a task that is run again writes the same
name again, so a lost executor leaves no half file and no second copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """An output stream whose bytes become ``uri`` once the block ends without an error."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        yield out
    system.move(unfinished, path)


def open_file(uri: str) -> NativeFile:
    """``uri`` for random access."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
