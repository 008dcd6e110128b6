"""Binary personal-mailbox files (format 'pst') inside archives, read through
a caller-supplied decoder.

A decoder is a function `decode(file)` of a seekable binary file that yields rows
while it reads: ('folder', values), ('item', values) or ('recipient', values), in
the column order of MAILBOX_FOLDER_FIELDS, MAILBOX_ITEM_FIELDS and
MAILBOX_RECIPIENT_FIELDS. `mailframe.sources.pst.read_mailbox` is one. It runs in
the Python workers, which pass its rows on at once, so a mailbox may be larger
than their memory. Any exception adds one failure for the file, and the rows that
it had given until then are withdrawn by `mailbox_tables`.

The decoded rows become the three mailbox tables, which the relational
mailbox rules (`mailframe.operators.mailboxes`) flatten into emails.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.sources.archives import _Batcher, extension_of
from mailframe.sources.files import open_file, storage_settings

MAILBOX_FOLDER_FIELDS = ("folder_id", "parent_id", "position", "display_name")
MAILBOX_ITEM_FIELDS = (
    "item_id",
    "folder_id",
    "position",
    "message_class",
    "internet_message_id",
    "subject",
    "body",
    "sender",
    "submit_time",
)
MAILBOX_RECIPIENT_FIELDS = ("item_id", "position", "address", "display_name", "type_code")

_ROWS = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("entry", T.IntegerType()),
        T.StructField("mailbox", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("folder_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("message_class", T.StringType()),
        T.StructField("internet_message_id", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("submit_time", T.TimestampType()),
        T.StructField("address", T.StringType()),
        T.StructField("type_code", T.IntegerType()),
    ]
)

# Mailboxes up to this size are unpacked in memory. Larger ones are read through
# the archive, where going back in a compressed entry means unpacking it again.
UNPACKED_BYTES = 256 << 20

Decoder = Callable[[BinaryIO], Iterable[tuple[str, tuple]]]
_FIELDS = {"folder": MAILBOX_FOLDER_FIELDS, "item": MAILBOX_ITEM_FIELDS, "recipient": MAILBOX_RECIPIENT_FIELDS}
_ARROW = {
    T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.TimestampType: pa.timestamp("us", tz="UTC"),
}
_ARROW_ROWS = pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in _ROWS.fields])


def _decoded_entries(archive: zipfile.ZipFile, positions: Iterable[int], decoder: Decoder) -> Iterator[dict]:
    """Tagged rows of the entries at `positions`, as they are read."""
    entries = archive.infolist()
    for position in positions:
        info = entries[position]
        own = {"entry": position, "mailbox": info.filename}
        try:
            with archive.open(info) as packed:
                file = io.BytesIO(packed.read()) if info.file_size <= UNPACKED_BYTES else packed
                for kind, values in decoder(file):
                    yield own | {"kind": kind} | dict(zip(_FIELDS[kind], values))
        except Exception as exc:  # the whole mailbox is one failure
            yield own | {"kind": "failure", "reason": f"undecodable mailbox: {type(exc).__name__}: {exc}"}


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batcher = _Batcher(_ARROW_ROWS, "body")
    for row in rows:
        if full := batcher.add(**row):
            yield full
    if rest := batcher.flush():
        yield rest


def decode_mailbox_files(archives: DataFrame, decoder: Decoder, fmt: str = "pst") -> DataFrame:
    """Decode every entry with extension `fmt` of `archives` (path, content) into
    tagged mailbox rows.

    kind is 'folder', 'item' or 'recipient' for decoded rows, and 'failure' for a
    mailbox file that did not decode (or an unreadable archive, mailbox null).
    `entry` is the file's place in its archive, as names may repeat.
    """
    if decoder is None:
        raise ValueError("a mailbox decoder is required")

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py()))
            except Exception as exc:  # the whole archive is one failure
                yield {"archive": path, "kind": "failure", "reason": f"unreadable archive: {type(exc).__name__}: {exc}"}
                continue
            selected = [i for i, info in enumerate(archive.infolist()) if extension_of(info.filename) == fmt]
            for row in _decoded_entries(archive, selected, decoder):
                yield row | {"archive": path}

    return archives.select("path", "content").mapInArrow(lambda batches: (b for x in batches for b in _batches(rows(x))), _ROWS)


def decode_mailbox_refs(refs: DataFrame, decoder: Decoder) -> DataFrame:
    """`decode_mailbox_files` for archives read by path: `refs` comes from
    mailframe.sources.archives.selected_entry_refs, and all tasks share them."""
    settings = storage_settings(refs.sparkSession)

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for ref in batch.to_pylist():
            if ref["read_error"]:
                yield {"archive": ref["archive"], "kind": "failure", "reason": ref["read_error"]}
            elif ref["positions"]:
                with open_file(ref["archive"], settings) as file, zipfile.ZipFile(file) as archive:
                    for row in _decoded_entries(archive, ref["positions"], decoder):
                        yield row | {"archive": ref["archive"]}

    spread = refs.repartition(refs.sparkSession.sparkContext.defaultParallelism, "archive", "positions")
    return spread.mapInArrow(lambda batches: (b for x in batches for b in _batches(rows(x))), _ROWS)


def mailbox_tables(decoded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split tagged rows into (folders, items, recipients) tables, without the rows
    of files that failed later on. Archives may hold files of one name, so a
    mailbox is named by archive, place and entry. `decoded` is read several times:
    store it first."""
    failed = decoded.where("kind = 'failure' AND entry IS NOT NULL").select("archive", "entry").distinct()
    whole = decoded.join(failed, ["archive", "entry"], "left_anti").withColumn(
        "mailbox", F.concat_ws("\0", "archive", F.col("entry").cast("string"), "mailbox")
    )
    folders, items, recipients = (whole.where(F.col("kind") == kind).select("mailbox", *fields) for kind, fields in _FIELDS.items())
    return folders, items, recipients


def mailbox_failures(decoded: DataFrame) -> DataFrame:
    """One row per mailbox file (or archive) that could not be decoded."""
    return decoded.where(F.col("kind") == "failure").select(
        "archive", F.col("mailbox").alias("file_name"), "reason"
    )
