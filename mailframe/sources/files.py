"""Files by path: empty ones that Spark passes over, opening files inside tasks,
and putting finished outputs in their place.

Paths are written as for Spark. Tasks read parts of large files through pyarrow,
which knows the common file systems; `opens_in_tasks` says whether it knows the
one of a path.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes that tasks ask a store for at a time.
READ_BYTES = 1 << 20

_SCHEME = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?=/)")
_S3 = ("s3", "s3a", "s3n")
_OTHER = ("hdfs", "gs", "abfs", "abfss")
# Cluster settings of the S3 connector, and what pyarrow calls them.
_S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def empty_files(files: DataFrame) -> DataFrame:
    """The zero-length files that a `binaryFile` listing covers but gives no rows
    for: path and length.

    Spark lists all files on its driver in any case; only their names are
    compared here, by all tasks.
    """
    listed = [re.sub("^file:///", "file:/", unquote(name)) for name in files.inputFiles()]
    names = files.sparkSession.createDataFrame(pa.table({"path": pa.array(listed, pa.string())}))
    return names.join(files.select("path"), "path", "left_anti").select("path", F.lit(0).cast("long").alias("length"))


def _scheme(path: str) -> str:
    m = _SCHEME.match(path)
    return m[1].lower() if m else "file"


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """The session's S3 settings in pyarrow's words, for `open_file`."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {name: conf.get(key) for key, name in _S3_SETTINGS.items()}
    return {name: value for name, value in found.items() if value}


def file_system(path: str, settings: dict[str, str]) -> tuple[fs.FileSystem, str]:
    """The pyarrow file system of a path, and the path inside it."""
    scheme = _scheme(path)
    inner = _SCHEME.sub("", path, count=1)
    if scheme == "file":
        return fs.LocalFileSystem(), inner if inner == path else "/" + inner.lstrip("/")
    if scheme in _S3:
        return fs.S3FileSystem(**settings), inner.lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def opens_in_tasks(path: str, settings: dict[str, str]) -> bool:
    """Whether tasks can open files of this path's file system by themselves."""
    if _scheme(path) not in ("file", *_S3, *_OTHER):
        return False
    try:
        file_system(path, settings)
    except (OSError, ImportError):  # a file system whose own library is missing
        return False
    return True


class _Ranges(io.RawIOBase):
    """A pyarrow file that fails as Python's own files do: readers of archives
    look before the start of short ones, and expect an OSError there."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        return self.file.readinto(buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        start = {io.SEEK_SET: 0, io.SEEK_CUR: self.file.tell(), io.SEEK_END: self.file.size()}[whence]
        if start + offset < 0:
            raise OSError("position before the start of the file")
        return self.file.seek(min(start + offset, self.file.size()))

    def close(self) -> None:
        self.file.close()
        super().close()


def open_file(path: str, settings: dict[str, str]) -> io.BufferedReader:
    """Open a file for reading any part of it."""
    system, inner = file_system(path, settings)
    return io.BufferedReader(_Ranges(system.open_input_file(inner)), READ_BYTES)


def _hadoop(spark: SparkSession, path: str):
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def matching_paths(spark: SparkSession, path: str) -> list[str]:
    """The full names of what `path` (a folder, file or glob) stands for."""
    system, name = _hadoop(spark, path)
    found = [str(status.getPath()) for status in system.globStatus(name) or []]
    if not found:
        raise FileNotFoundError(path)
    return found


def list_folder(path: str, settings: dict[str, str]) -> Iterator[tuple[str, int | None]]:
    """Full names and lengths of what lies directly in a folder, or of a file
    itself; folders have no length. Names that Spark passes over are left out."""
    system, inner = file_system(path, settings)
    info = system.get_file_info(inner)
    if info.type == fs.FileType.File:
        yield path, info.size
        return
    for found in system.get_file_info(fs.FileSelector(inner)):
        name = found.base_name
        if not (name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")):
            yield f"{path.rstrip('/')}/{name}", None if found.type == fs.FileType.Directory else found.size


def exists(spark: SparkSession, path: str) -> bool:
    system, name = _hadoop(spark, path)
    return system.exists(name)


def put_in_place(spark: SparkSession, made: str, path: str) -> None:
    """Give the finished folder `made` its final `path` and mark it as complete."""
    system, source = _hadoop(spark, made)
    _, target = _hadoop(spark, path)
    system.mkdirs(target.getParent())
    if system.exists(target) or not system.rename(source, target):
        raise FileExistsError(f"cannot put the output in place, {path} exists or cannot be written")
    system.create(_hadoop(spark, f"{path}/_SUCCESS")[1]).close()


def delete_made(spark: SparkSession, made: str) -> None:
    """Delete a folder that this run made; nothing happens where it is gone."""
    system, name = _hadoop(spark, made)
    system.delete(name, True)
