"""Binary file sources: ZIP archives and loose message files.

Files come from Spark's `binaryFile` source (or any table with the same
`path` and `content` columns). Unzipping is a `mapInArrow` stage: each task
opens its archives in memory and streams entries out in Arrow batches whose
size is bounded in bytes, so one large archive never builds one huge batch.
"""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.session import cut_lineage
from mailframe.sources.files import empty_files, list_folder, matching_paths, open_file, storage_settings

# Arrow output batches are flushed at whichever bound is reached first.
BATCH_BYTES = 32 << 20
BATCH_ROWS = 1024


def read_binary_files(
    spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True
) -> DataFrame:
    """List files under `path` (a folder, file or glob) as (path,
    modification_time, length, content). Paths pass to Spark unchanged, so any
    Hadoop file system works. Spark gives no rows for files of zero bytes; see
    `with_empty_files`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).withColumnRenamed("modificationTime", "modification_time")


def with_empty_files(files: DataFrame) -> DataFrame:
    """A listing of `read_binary_files` with the files of zero bytes; these have no
    modification time."""
    empty = empty_files(files).withColumn("content", F.lit(b""))
    return files.unionByName(empty, allowMissingColumns=True)


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """All files below `path`, empty ones included, as (path, length).

    Tasks list the folders, one level of the tree after the other, and the names stay
    in the checkpoint folder. A `binaryFile` listing holds every file on the driver.
    """
    settings = storage_settings(spark)

    def run(batches):
        for batch in batches:
            b = _Batcher(pa.schema([("path", pa.string()), ("length", pa.int64())]))
            for folder in batch.column("path").to_pylist():
                for name, length in list_folder(folder, settings):
                    r = b.add(path=name, length=length)
                    if r is not None:
                        yield r
            r = b.flush()
            if r is not None:
                yield r

    folders = spark.createDataFrame([(root,) for root in matching_paths(spark, path)], "path string")
    files = None
    while files is None or not folders.isEmpty():
        found = cut_lineage(folders.repartition("path").mapInArrow(run, "path string, length long"))
        level = found.where("length IS NOT NULL")
        files = level if files is None else files.unionByName(level)
        folders = found.where("length IS NULL").select("path")
    return files


def read_listed_files(files: DataFrame) -> DataFrame:
    """The files of a listing (path, length) with their content, opened by the tasks."""
    settings = storage_settings(files.sparkSession)
    out = pa.schema([("path", pa.string()), ("length", pa.int64()), ("content", pa.binary())])

    def run(batches):
        for batch in batches:
            b = _Batcher(out, "content")
            for row in batch.to_pylist():
                with open_file(row["path"], settings) as file:
                    r = b.add(**row, content=file.read())
                if r is not None:
                    yield r
            r = b.flush()
            if r is not None:
                yield r

    return files.select("path", "length").repartition("path").mapInArrow(run, "path string, length long, content binary")


def extension_of(name: str | None) -> str:
    """Python twin of functions.file_extension, used to select entries while
    unzipping so unselected entries are never inflated."""
    if name is None:
        return ""
    seg = name.replace("\\", "/").rsplit("/", 1)[-1]
    return seg.rsplit(".", 1)[1] if "." in seg else ""


def _open(content):
    if content is None:
        raise zipfile.BadZipFile("no content")
    return zipfile.ZipFile(io.BytesIO(content))


class _Batcher:
    """Accumulate rows column-wise and cut Arrow batches by bytes and rows."""

    def __init__(self, schema: pa.Schema, size_column: str | None = None):
        self.schema = schema
        self.size_column = size_column
        self._reset()

    def _reset(self):
        self.cols = {f.name: [] for f in self.schema}
        self.bytes = 0
        self.rows = 0

    def add(self, **row):
        for k, v in self.cols.items():
            v.append(row.get(k))
        if self.size_column and row.get(self.size_column) is not None:
            self.bytes += len(row[self.size_column])
        self.rows += 1
        if self.bytes >= BATCH_BYTES or self.rows >= BATCH_ROWS:
            return self.flush()
        return None

    def flush(self):
        if not self.rows:
            return None
        batch = pa.RecordBatch.from_arrays(
            [pa.array(self.cols[f.name], type=f.type) for f in self.schema], schema=self.schema
        )
        self._reset()
        return batch


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size", T.LongType()),
    ]
)


def archive_listing(archives: DataFrame) -> DataFrame:
    """Central-directory listing: one row per entry (no inflation), and one row
    with null file_name for an archive that cannot be opened or has no entries.

    Columns: archive, length, readable, file_name, size.
    """
    out = pa.schema(
        [("archive", pa.string()), ("length", pa.int64()), ("readable", pa.bool_()),
         ("file_name", pa.string()), ("size", pa.int64())]
    )

    def run(batches):
        for batch in batches:
            b = _Batcher(out)
            paths = batch.column("path").to_pylist()
            lengths = batch.column("length").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                # One archive's bytes at a time, not the whole batch as Python objects.
                content = contents[i].as_py()
                try:
                    infos = _open(content).infolist()
                except Exception:  # unreadable archive: one row, readable=false
                    r = b.add(archive=paths[i], length=lengths[i], readable=False)
                    if r is not None:
                        yield r
                    continue
                if not infos:
                    # A readable archive without entries still gets its row.
                    r = b.add(archive=paths[i], length=lengths[i], readable=True)
                    if r is not None:
                        yield r
                for info in infos:
                    r = b.add(archive=paths[i], length=lengths[i], readable=True,
                              file_name=info.filename, size=info.file_size)
                    if r is not None:
                        yield r
            r = b.flush()
            if r is not None:
                yield r

    return archives.select("path", "length", "content").mapInArrow(run, LISTING_SCHEMA)


ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def list_archive_entries(archives: DataFrame) -> DataFrame:
    """Every entry of every readable archive with its uncompressed bytes.

    Directory entries and decoys are kept; archives that cannot be opened give
    no rows. An entry whose data cannot be inflated keeps a null content.
    """
    out = pa.schema(
        [("archive", pa.string()), ("file_name", pa.string()), ("size", pa.int64()),
         ("content", pa.binary())]
    )

    def run(batches):
        for batch in batches:
            b = _Batcher(out, "content")
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                # One archive's bytes at a time, not the whole batch as Python objects.
                content = contents[i].as_py()
                try:
                    zf = _open(content)
                    infos = zf.infolist()
                except Exception:  # unreadable archive gives no entries
                    continue
                for info in infos:
                    try:
                        data = zf.read(info)
                    except Exception:  # corrupt entry data
                        data = None
                    r = b.add(archive=paths[i], file_name=info.filename, size=info.file_size, content=data)
                    if r is not None:
                        yield r
            r = b.flush()
            if r is not None:
                yield r

    return archives.select("path", "content").mapInArrow(run, ENTRIES_SCHEMA)


SELECTED_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("read_error", T.StringType()),
    ]
)


def selected_archive_entries(archives: DataFrame, fmt: str, emit: bool = True) -> DataFrame:
    """Unzip only the entries whose extension equals `fmt` (case-sensitive).

    Rows with a file_name are selected entries (content, or read_error when
    the entry data is corrupt). Each archive also yields one summary row with
    a null file_name: `skipped` counts its unselected entries, and
    `read_error` is set when the archive cannot be opened at all. With
    `emit=False` selected entries are only counted, never inflated (a format
    with no decoder).
    """
    out = pa.schema(
        [("archive", pa.string()), ("file_name", pa.string()), ("content", pa.binary()),
         ("skipped", pa.int64()), ("read_error", pa.string())]
    )

    def run(batches):
        for batch in batches:
            b = _Batcher(out, "content")
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i in range(batch.num_rows):
                # One archive's bytes at a time, not the whole batch as Python objects.
                content = contents[i].as_py()
                try:
                    zf = _open(content)
                    infos = zf.infolist()
                except Exception as exc:  # the whole archive is one failure
                    r = b.add(archive=paths[i], skipped=0,
                              read_error=f"unreadable archive: {type(exc).__name__}: {exc}")
                    if r is not None:
                        yield r
                    continue
                skipped = 0
                for info in infos:
                    if extension_of(info.filename) != fmt:
                        skipped += 1
                        continue
                    if not emit:
                        continue
                    try:
                        data, err = zf.read(info), None
                    except Exception as exc:  # corrupt entry data is one failed file
                        data, err = None, f"unreadable entry: {type(exc).__name__}: {exc}"
                    r = b.add(archive=paths[i], file_name=info.filename, content=data, read_error=err)
                    if r is not None:
                        yield r
                r = b.add(archive=paths[i], skipped=skipped)
                if r is not None:
                    yield r
            r = b.flush()
            if r is not None:
                yield r

    return archives.select("path", "content").mapInArrow(run, SELECTED_SCHEMA)


def mail_file_entries(files: DataFrame, *keep: str) -> DataFrame:
    """Loose files in entry form: archive null, file_name = path, content,
    plus any columns named in `keep` (such as length)."""
    return files.select(
        F.lit(None).cast("string").alias("archive"),
        F.col("path").alias("file_name"),
        F.col("content"),
        *keep,
    )


# --- reading archives by path, whatever their size --------------------------

# Uncompressed bytes of the entries that one reference covers.
RUN_BYTES = 64 << 20

REFS_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("skipped", T.LongType()),
        T.StructField("read_error", T.StringType()),
    ]
)


def archive_paths(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Archive files under `path` as (path, length), empty ones included. Without
    the content column Spark does not read the files."""
    files = read_binary_files(spark, path, glob).select("path", "length")
    return files.unionByName(empty_files(files))


def selected_entry_refs(paths: DataFrame, fmt: str) -> DataFrame:
    """Read only each archive's central directory and refer to the entries
    whose extension equals `fmt` by their positions in it, in runs of about
    RUN_BYTES. One summary row per archive has null positions, `skipped` =
    unselected entries and `read_error` when it cannot be opened. No entry is
    inflated here."""
    settings = storage_settings(paths.sparkSession)
    out = pa.schema(
        [("archive", pa.string()), ("positions", pa.list_(pa.int32())), ("skipped", pa.int64()), ("read_error", pa.string())]
    )

    def run(batches):
        for batch in batches:
            b = _Batcher(out)
            for p in batch.column("path").to_pylist():
                # A file that cannot be opened ends the task; only its content
                # can make it a failure.
                with open_file(p, settings) as file:
                    try:
                        infos = zipfile.ZipFile(file).infolist()
                    except Exception as exc:  # the whole archive is one failure
                        r = b.add(archive=p, skipped=0, read_error=f"unreadable archive: {type(exc).__name__}: {exc}")
                        if r is not None:
                            yield r
                        continue
                skipped, positions, size = 0, [], 0
                for position, info in enumerate(infos):
                    if extension_of(info.filename) != fmt:
                        skipped += 1
                        continue
                    if positions and size + info.file_size > RUN_BYTES:
                        r = b.add(archive=p, positions=positions)
                        if r is not None:
                            yield r
                        positions, size = [], 0
                    positions.append(position)
                    size += info.file_size
                if positions:
                    r = b.add(archive=p, positions=positions)
                    if r is not None:
                        yield r
                r = b.add(archive=p, skipped=skipped)
                if r is not None:
                    yield r
            r = b.flush()
            if r is not None:
                yield r

    return paths.select("path").mapInArrow(run, REFS_SCHEMA)


def read_entry_refs(refs: DataFrame) -> DataFrame:
    """Inflate the entries that references point at, opening an archive by path
    once per reference. Adds `content`; summary rows pass through."""
    settings = storage_settings(refs.sparkSession)
    out = pa.schema(
        [("archive", pa.string()), ("file_name", pa.string()), ("content", pa.binary()),
         ("skipped", pa.int64()), ("read_error", pa.string())]
    )

    def entries_of(row):
        if row["positions"] is None:
            yield {"skipped": row["skipped"], "read_error": row["read_error"]}
            return
        with open_file(row["archive"], settings) as file, zipfile.ZipFile(file) as zf:
            infos = zf.infolist()
            for position in row["positions"]:
                info, data, err = infos[position], None, None
                try:
                    data = zf.read(info)
                except Exception as exc:  # corrupt entry data is one failed file
                    err = f"unreadable entry: {type(exc).__name__}: {exc}"
                yield {"file_name": info.filename, "content": data, "read_error": err}

    def run(batches):
        for batch in batches:
            b = _Batcher(out, "content")
            for row in batch.to_pylist():
                for entry in entries_of(row):
                    r = b.add(archive=row["archive"], **entry)
                    if r is not None:
                        yield r
            r = b.flush()
            if r is not None:
                yield r

    return refs.mapInArrow(run, SELECTED_SCHEMA)
