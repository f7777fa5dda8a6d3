"""Folders of raw files: one file per row written, every file read.

Spark's own readers pass over empty files and over names that start with '.' or
'_'; score reports have both.  This source reads whatever lies under a folder,
as whole bodies or line by line, and writes rows as files of their own.  A
write either ends with the marker ``_SUCCESS`` or removes what it wrote.

Folders are named as everywhere in Spark: a path without a scheme belongs to the
session's default file system.  Tasks open them through Arrow's file systems
(local and mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from foldgrade.session import qualified

FORMAT = "raw_files"
MARKER = "_SUCCESS"
BLOCK = 1 << 20
PARTITION_BYTES = 32 << 20
PARTITION_FILES = 2000
BODIES = "path string, body string"
LINES = "path string, line_no int, line string"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass
class Files(InputPartition):
    """Files of one task, as paths below the folder."""

    names: list[str]


class FolderReader(DataSourceReader):
    def __init__(self, uri: str, lines: bool):
        self.uri, self.lines = uri, lines

    def partitions(self) -> list[Files]:
        files, root = open_folder(self.uri)
        parts, size = [Files([])], 0
        for info in files.get_file_info(fs.FileSelector(root, recursive=True)):
            name = info.path[len(root.rstrip("/")) + 1:]
            if not info.is_file or name == MARKER:
                continue
            if size >= PARTITION_BYTES or len(parts[-1].names) >= PARTITION_FILES:
                parts.append(Files([]))
                size = 0
            parts[-1].names.append(name)
            size += info.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(self.uri)
        for name in partition.names:
            with files.open_input_stream(f"{root}/{name}") as source:
                if self.lines:
                    yield from numbered_lines(original_path(name), source)
                else:
                    body = source.read().decode("utf-8", "replace")
                    yield pa.RecordBatch.from_pydict({"path": [original_path(name)], "body": [body]})


def numbered_lines(path: str, source: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    """The lines of a file, split at line feeds only, about a megabyte at a time."""
    rest, number = b"", 1
    while block := source.read(BLOCK):
        *lines, rest = (rest + block).split(b"\n")
        yield line_rows(path, number, lines)
        number += len(lines)
    if rest:
        yield line_rows(path, number, [rest])


def line_rows(path: str, number: int, lines: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "path": pa.array([path] * len(lines), pa.string()), "line_no": pa.array(range(number, number + len(lines)), pa.int32()),
        "line": pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())})


class FolderWriter(DataSourceArrowWriter):
    """Writes rows (file, data) as files; names are noted before they are written, so that an abort finds them all."""

    def __init__(self, uri: str):
        self.uri, self.run = uri, f".writing-{uuid.uuid4().hex}"
        files, root = open_folder(uri)
        files.create_dir(f"{root}/{self.run}", recursive=True)
        if len(files.get_file_info(fs.FileSelector(root))) > 1:
            files.delete_dir(f"{root}/{self.run}")
            raise FileExistsError(f"{uri} is not empty")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = open_folder(self.uri)
        made = set()
        for batch in iterator:
            names = batch["file"].to_pylist()
            bad = [name for name in names if not name or {"", ".", ".."} & set(name.split("/"))]
            if bad:
                raise ValueError(f"not a file name: {bad[0]!r}")
            with files.open_output_stream(f"{root}/{self.run}/{uuid.uuid4().hex}") as note:
                note.write("\0".join(names).encode())
            for name, data in zip(names, batch["data"]):
                folder = f"{root}/{name}".rpartition("/")[0]
                if folder not in made:
                    files.create_dir(folder, recursive=True)
                    made.add(folder)
                with files.open_output_stream(f"{root}/{name}") as out:
                    out.write(data.as_buffer() or b"")
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = open_folder(self.uri)
        files.delete_dir(f"{root}/{self.run}")
        files.open_output_stream(f"{root}/{MARKER}").close()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = open_folder(self.uri)
        for note in files.get_file_info(fs.FileSelector(f"{root}/{self.run}")):
            with files.open_input_stream(note.path) as names:
                written = [f"{root}/{name}" for name in names.read().decode().split("\0")]
            for info in files.get_file_info(written):
                if info.is_file:
                    files.delete_file(info.path)
        files.delete_dir(f"{root}/{self.run}")


class RawFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return LINES if self.options.get("lines") == "true" else BODIES

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options["path"], self.options.get("lines") == "true")

    def writer(self, schema, overwrite: bool) -> FolderWriter:
        return FolderWriter(self.options["path"])


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """path and body of every file below a folder."""
    spark.dataSource.register(RawFiles)
    return spark.read.format(FORMAT).load(qualified(spark, folder))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """path, line_no (from 1) and line of every file below a folder; a carriage return stays with its line."""
    spark.dataSource.register(RawFiles)
    return spark.read.format(FORMAT).option("lines", "true").load(qualified(spark, folder))


def write_files(rows: DataFrame, folder: str, file: Column, data: Column) -> None:
    """Write each row's `data` (binary) to `file`, a path below a new or empty folder.

    Rows that share a name must share their data: the last one written stays."""
    rows.sparkSession.dataSource.register(RawFiles)
    (rows.select(file.alias("file"), data.alias("data")).write.format(FORMAT).mode("append")
     .save(qualified(rows.sparkSession, folder)))


def escaped_parts(path: Column) -> Column:
    """The segments of a path as names that every file system takes: '@' ends those that would mean another folder."""
    return F.transform(F.split(path, "/", -1), lambda part: F.concat(F.url_encode(part), F.when(part.isin("", ".", ".."), F.lit("@")).otherwise("")))


def escaped_file(path: Column, number: Column) -> Column:
    """A file name from which any path can be told, also an empty or repeated one: '<escaped path>@<number>'."""
    return F.concat(F.array_join(escaped_parts(path), "/"), F.lit("@"), number.cast("string"))


def original_path(name: str) -> str:
    """The path that a file name was made from; a name not made here is its own path."""
    if not re.search(r"@\d+\Z", name):
        return name
    return "/".join(unquote_plus(re.sub(r"@\d*\Z", "", part)) for part in re.sub(r"@\d+\Z", "", name).split("/"))


# The source runs inside Spark tasks; ship it by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
