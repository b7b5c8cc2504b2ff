"""Utilities for output directories on any Hadoop-compatible file system.

A directory is complete once Spark's output committer has written its `_SUCCESS` marker.
"""

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_CAN_CONCATENATE = "fs.capability.paths.concat"
_COPY_BUFFER_BYTES = 1 << 20


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the success marker even if the cluster config disables it."""
    return rows.write.option(MARKER_OPTION, "true")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileExistsError` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output {path} already exists")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_once(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> None:
    """Call `write(folder)` unless the directory is already complete, making the step idempotent.

    Partial output from an interrupted attempt is moved to a sibling `_incomplete-<name>-<id>`.
    """
    if is_complete(spark, folder):
        return
    fs, hadoop_path = locate(spark, folder)
    if fs.exists(hadoop_path):
        backup_name = f"_incomplete-{hadoop_path.getName()}-{uuid.uuid4().hex}"
        _, backup_path = locate(
            spark, f"{hadoop_path.getParent().toString()}/{backup_name}"
        )
        if not fs.rename(hadoop_path, backup_path):
            raise OSError(f"Could not set the incomplete folder {folder} aside")
    write(folder)


def write_concatenated(
    spark: SparkSession, folder: str, write_parts: Callable[[str], object]
) -> None:
    """Concatenate the part files from `write_parts` into one file and mark `folder` complete.

    File systems that support concat, such as HDFS, only relink the blocks. On others, the bytes
    are copied as a stream in constant memory.
    """
    staging_dir = f"{folder}/_parts-{uuid.uuid4().hex}"
    write_parts(staging_dir)
    fs, staging_path = locate(spark, staging_dir)
    statuses = [
        part for part in fs.listStatus(staging_path) if _part_number(part) is not None
    ]
    statuses.sort(key=_part_number)
    part_paths = [part.getPath() for part in statuses if part.getLen()] or [
        statuses[0].getPath()
    ]

    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    merged = part_paths[0]
    if len(part_paths) > 1:
        merged = path_cls(staging_path, "whole")
        _concatenate(spark, fs, part_paths, merged)
    size_matches = fs.getFileStatus(merged).getLen() == sum(
        part.getLen() for part in statuses
    )
    if not (
        size_matches
        and fs.rename(merged, path_cls(folder, statuses[0].getPath().getName()))
    ):
        raise OSError(f"Could not join the parts in {staging_dir}")
    fs.delete(staging_path, True)
    fs.create(path_cls(folder, SUCCESS_MARKER), False).close()


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _concatenate(
    spark: SparkSession, files: Any, parts: list[Any], target: Any
) -> None:
    hadoop = spark._jvm.org.apache.hadoop
    if files.hasPathCapability(target, _CAN_CONCATENATE):
        # Some file systems append to the target and others overwrite it, so start with it empty.
        files.create(target, False).close()
        source_paths = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
        source_paths[:] = parts
        files.concat(target, source_paths)
        return
    with closing(files.create(target, False)) as output_stream:
        for part in parts:
            with closing(files.open(part)) as input_stream:
                hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def _part_number(status: Any) -> int | None:
    match = re.match(r"part-(\d+)", status.getPath().getName())
    return int(match[1]) if match else None
