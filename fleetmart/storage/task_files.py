"""File listing and access from executor tasks, for when Spark would skip files or can't write the format."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from fleetmart.storage.files import Folder

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def open_folder(uri: str) -> fs.FileSystem:
    """Return a file system rooted at a `Folder.uri`. Supports local or mounted paths, HDFS, S3, GCS and Azure."""
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List file_name, byte_cnt and modified_at for all files, including empty and hidden ones. Runs on an executor."""
    uri = Folder(spark, folder).uri

    def fetch_file_metadata(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = open_folder(uri).get_file_info(
            fs.FileSelector("", recursive=recursive)
        )
        files = [entry for entry in entries if entry.is_file]
        yield pa.record_batch(
            {
                "file_name": pa.array([file.path for file in files], pa.string()),
                "byte_cnt": pa.array([file.size for file in files], pa.int64()),
                "modified_at": pa.array(
                    [file.mtime_ns // 1000 for file in files], pa.timestamp("us", "UTC")
                ),
            }
        )

    return spark.range(0, 1, 1, 1).mapInArrow(
        fetch_file_metadata, "file_name string, byte_cnt bigint, modified_at timestamp"
    )
