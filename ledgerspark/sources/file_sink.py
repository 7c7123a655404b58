"""A sink that streams chunks of bytes into files, all of which appear at once or not at all."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

#: Files are read until so many bytes or files are together, which then leave the task.
BYTES_AT_ONCE = 8 << 20
FILES_AT_ONCE = 5_000


def open_store(uri: str):
    """The file system that holds ``uri``, and the path there. A path without a scheme is a local one."""
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


@dataclass
class _Written(WriterCommitMessage):
    """The folder that one task filled, or None if it had no rows."""

    folder: str | None


class _ChunkWriter(DataSourceArrowWriter):
    def __init__(self, root: str):
        self.root = root
        self.run = uuid.uuid4().hex

    def _unfinished(self, base: str) -> str:
        return f"{base}/_writing-{self.run}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, base = open_store(self.root)
        attempt, folder, names, out, made = uuid.uuid4().hex, None, set(), None, None
        try:
            for batch in iterator:
                for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                    if out is None or name != current:
                        if out is not None:
                            out.close()
                            out = None
                        if name in names:
                            raise ValueError(f"the chunks of {name} do not follow one another")
                        if folder is None:
                            folder = f"{self._unfinished(base)}/{attempt}"
                            store.create_dir(folder, recursive=True)
                        if "/" in name and name.rpartition("/")[0] != made:
                            made = name.rpartition("/")[0]
                            store.create_dir(f"{folder}/{made}", recursive=True)
                        names.add(name)
                        current, out = name, store.open_output_stream(f"{folder}/{name}", compression=None)
                    if content.is_valid:
                        out.write(content.as_buffer())
        finally:
            if out is not None:
                out.close()
        return _Written(attempt if folder else None)

    def commit(self, messages: list[_Written | None]) -> None:
        store, base = open_store(self.root)
        store.create_dir(base, recursive=True)
        filled = [m.folder for m in messages if m and m.folder]
        for number, folder in enumerate(filled):
            store.move(f"{self._unfinished(base)}/{folder}", f"{base}/part-{number:05d}-{self.run}")
        self._clear(store, base)

    def abort(self, messages: list[_Written | None]) -> None:
        self._clear(*open_store(self.root))

    def _clear(self, store, base: str) -> None:
        """Remove this run's own folder of unfinished files, such as those of lost executors."""
        from pyarrow import fs

        unfinished = self._unfinished(base)
        if store.get_file_info(unfinished).type == fs.FileType.Directory:
            store.delete_dir(unfinished)


class ChunkSink(DataSource):
    """Write format ``file_chunks``; its option ``path`` names the folder."""

    @classmethod
    def name(cls) -> str:
        return "file_chunks"

    def writer(self, schema, overwrite: bool) -> _ChunkWriter:
        return _ChunkWriter(self.options["path"])


def write_chunks(chunks: DataFrame, root: str) -> None:
    """Write rows of ``file_name`` and ``content`` (binary) as files below ``root``.

    Rows with the same name are chunks of one file; they must follow one another in one partition. A name may
    begin with folders. Each
    chunk goes to the file as it comes, so a file may be larger than memory. Tasks write to a folder of
    unfinished files, and each task's folder moves to ``root/part-*`` once all have finished. If the job
    fails, no file is left. ``root`` is a folder that all executors reach, on a file system that renames
    folders (local, NFS, HDFS).
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = chunks.sparkSession
    spark.dataSource.register(ChunkSink)
    chunks.select("file_name", "content").write.format("file_chunks").mode("append").option("path", root).save()


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that ``write_chunks`` left below ``root``, as ``file_name`` and whole ``content``.

    The driver only lists the folders that tasks wrote; the files in each are listed and read by one task, so
    there may be more of them than the driver can list.
    """
    from pyarrow import fs

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    store, base = open_store(root)
    found = store.get_file_info(fs.FileSelector(base, allow_not_found=True))
    folders = [(f"{root}/{f.base_name}",) for f in found if f.base_name.startswith("part-")]
    schema = "file_name string, content binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (f for batch in batches for f in batch.column(0).to_pylist()):
            store, base = open_store(folder)
            names, contents, size = [], [], 0
            for info in store.get_file_info(fs.FileSelector(base, recursive=True)):
                if info.type != fs.FileType.File:
                    continue
                with store.open_input_file(info.path) as file:
                    contents.append(file.read())
                names.append(info.path[len(base.rstrip("/")) + 1 :])
                size += len(contents[-1])
                if size > BYTES_AT_ONCE or len(names) == FILES_AT_ONCE:
                    yield pa.record_batch([pa.array(names), pa.array(contents, pa.binary())], ["file_name", "content"])
                    names, contents, size = [], [], 0
            if names:
                yield pa.record_batch([pa.array(names), pa.array(contents, pa.binary())], ["file_name", "content"])

    listed = spark.sparkContext.parallelize(folders, max(1, len(folders)))
    return spark.createDataFrame(listed, "folder string").mapInArrow(read, schema)


def written_files(spark, root: str, pattern: str = "*") -> DataFrame:
    """The ``path`` and ``length`` of the files below ``root`` whose names match ``pattern``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    return found.load(root).select("path", "length")
