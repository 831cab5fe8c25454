"""List files recursively, including hidden and empty ones.

Spark's own listing skips empty files and names that start with an underscore or a dot, such as a
camera's ``_DSC0001.png``. This listing skips only the metadata and temporary files of Hadoop's
writers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from millrace.operators.ordering import prefix_scan
from millrace.plans.batches import map_rows, create_small_dataframe
from millrace.plans.lineage import checkpoint_and_aggregate
from millrace.plans.storage import glob_paths
from millrace.plans.task_files import ExecutorFileSystems

_IGNORED_NAME_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")
_ENTRY_SCHEMA = (
    "path string, branch string, is_folder boolean, size bigint, modified bigint"
)

_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 1 << 20


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files at or under the paths matching a glob as ``path, branch, size, modified``.

    ``branch`` is the first subdirectory below the matched path, if any. The directories at each
    depth are listed in parallel on the executors.
    """
    roots = create_small_dataframe(
        spark, zip(glob_paths(spark, pattern)), "path string"
    )
    entries = map_rows(roots, _list_roots, _ENTRY_SCHEMA)
    files_by_depth = []
    while True:
        entries, folder_count = checkpoint_and_aggregate(entries, "count_if(is_folder)")
        files_by_depth.append(entries.filter("NOT is_folder").drop("is_folder"))
        if not folder_count:
            return reduce(DataFrame.union, files_by_depth)
        folders = entries.filter("is_folder").select("path", "branch")
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        entries = map_rows(
            folders.repartition(num_partitions), _list_folders, _ENTRY_SCHEMA
        )


def list_files_with_ids(spark: SparkSession, pattern: str, id_column: str) -> DataFrame:
    """Return :func:`list_files` with sequential IDs assigned from 0 in path order."""
    return prefix_scan(list_files(spark, pattern), ["path"], position=id_column)


def with_content(files: DataFrame, compression: str | None = None) -> DataFrame:
    """Add each listed file's bytes as ``content``; ``"detect"`` decompresses by file extension."""
    files, cost_bytes = checkpoint_and_aggregate(
        files, f"sum(size + {_FILE_OPEN_COST_BYTES})"
    )
    path_index = files.columns.index("path")

    def read_contents(rows: Iterable[tuple]) -> Iterator[tuple]:
        file_systems = ExecutorFileSystems()
        for row in rows:
            file_system, fs_path = file_systems.locate(row[path_index])
            with file_system.open_input_stream(fs_path, compression) as file:
                yield *row, file.read()

    repartitioned = files.repartition(1 + cost_bytes // _BYTES_PER_TASK)
    contents = map_rows(
        repartitioned,
        read_contents,
        f"{files.schema.toNullable().toDDL()}, content binary",
    )
    return contents if cost_bytes else contents.limit(0)


def _list_roots(roots: Iterable[tuple]) -> Iterator[tuple]:
    file_systems = ExecutorFileSystems()
    for (path,) in roots:
        file_system, fs_path = file_systems.locate(path)
        yield from _emit_entry(path, None, file_system.get_file_info(fs_path))


def _list_folders(folders: Iterable[tuple]) -> Iterator[tuple]:
    file_systems = ExecutorFileSystems()
    for path, branch in folders:
        file_system, fs_path = file_systems.locate(path)
        for info in file_system.get_file_info(fs.FileSelector(fs_path)):
            entry_branch = branch or (None if info.is_file else info.base_name)
            yield from _emit_entry(f"{path}/{info.base_name}", entry_branch, info)


def _emit_entry(path: str, branch: str | None, info: fs.FileInfo) -> Iterator[tuple]:
    if not _IGNORED_NAME_PATTERN.fullmatch(info.base_name):
        yield path, branch, not info.is_file, info.size, (info.mtime_ns or 0) // 1000
