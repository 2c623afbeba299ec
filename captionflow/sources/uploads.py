"""Uploaded files read from a folder per request, whatever their names.

Spark's own file sources skip names that start with ``.`` or ``_``, which uploaded
files may well do, so the folders are read by a data source of the library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

UPLOAD_SCHEMA = "job_id string, position int, filename string, content binary, received_at timestamp"
_ARROW_SCHEMA = pa.schema([("job_id", pa.string()), ("position", pa.int32()), ("filename", pa.string()),
                           ("content", pa.binary()), ("received_at", pa.timestamp("us", "UTC"))])
# Request folders that one task lists and reads.
FOLDERS_PER_TASK = 32


@dataclass
class _Folders(InputPartition):
    paths: list[str]


class _UploadReader(DataSourceReader):
    def __init__(self, root: str) -> None:
        self.root = root

    def _listed(self, store: fs.FileSystem, path: str, kind: fs.FileType) -> list[fs.FileInfo]:
        found = store.get_file_info(fs.FileSelector(path))
        return sorted((info for info in found if info.type == kind), key=lambda info: info.base_name)

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.root)
        paths = [info.path for info in self._listed(store, root, fs.FileType.Directory)]
        return [_Folders(paths[i:i + FOLDERS_PER_TASK]) for i in range(0, len(paths), FOLDERS_PER_TASK)] or [_Folders([])]

    def read(self, partition: _Folders) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.root)
        for folder in partition.paths:
            for position, info in enumerate(self._listed(store, folder, fs.FileType.File)):
                with store.open_input_stream(info.path) as file:
                    # One file at a time, as they may be large.
                    row = (folder.rstrip("/").rsplit("/", 1)[-1], position, info.base_name, file.read(), info.mtime)
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _ARROW_SCHEMA)],
                                                 schema=_ARROW_SCHEMA)


class UploadFolders(DataSource):
    """``spark.read.format("upload_folders").load(root)``: files under ``root/<job_id>/`` in the upload schema."""

    @classmethod
    def name(cls) -> str:
        return "upload_folders"

    def schema(self) -> str:
        return UPLOAD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _UploadReader(self.options["path"])


def read_upload_dirs(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root/<job_id>/`` in the upload schema: ``job_id, position, filename, content, received_at``.

    Positions follow file-name order within each request.  ``root`` is an absolute
    path or the address of any store that pyarrow reads.  The driver lists the
    request folders only; tasks list and read the files.
    """
    spark.dataSource.register(UploadFolders)
    return spark.read.format(UploadFolders.name()).load(root)
