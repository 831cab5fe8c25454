"""File I/O from executor tasks, where the Hadoop ``FileSystem`` API is unavailable."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, Row

from millrace.plans.storage import locate, qualify_path

_QUALIFIED_PATH_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ExecutorFileSystems:
    """A cache of Arrow file system connections for fully qualified Hadoop paths."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system for ``path`` and the corresponding path within it."""
        scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(authority, ':@')}/"
        if uri not in self._roots:
            self._roots[uri] = fs.FileSystem.from_uri(uri)
        file_system, root = self._roots[uri]
        return file_system, root.rstrip("/") + uri_path


def write_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each ``(name, bytes)`` row as a file in a directory accessible to all executors.

    Retried tasks overwrite their files, so every file is complete when this function returns.
    """
    output_dir = qualify_path(files_df.sparkSession, output_dir)
    hadoop_fs, hadoop_path = locate(files_df.sparkSession, output_dir)
    hadoop_fs.mkdirs(hadoop_path)

    def write_partition(rows: Iterable[Row]) -> None:
        file_system, root = ExecutorFileSystems().locate(output_dir)
        for name, data in rows:
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None
            ) as stream:
                stream.write(data)

    files_df.foreachPartition(write_partition)
