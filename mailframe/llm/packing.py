"""Packing of tokenised documents into training sequences of a fixed length.

Hierarchical residual packing: every task packs its own pieces best-fit, the
longest first, and emits the bins that are full or nearly so. The rest, the
underfull bins, meet in fewer and fewer tasks and are packed again as items,
until one round can hold them all. Only pieces' lengths and checksums travel;
the texts are read once.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailframe.llm.texts import TEXTS_PER_BATCH, passes, text_bytes
from mailframe.session import arrow_batch_rows, scratch_path

SEQUENCE_TOKENS = 4096
# A bin with at most this many free tokens is emitted without waiting for more.
NEARLY_FULL = 4
# Pieces that one task packs at a time.
PIECES_PER_TASK = 500_000
CACHED_WORDS = 400_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long, open boolean"
_NAMES = [f.split()[0] for f in PACKED_SCHEMA.split(", ")]


class _WordIds:
    """Token ids of texts, through a cache of their white-space separated
    stretches. The tokenizer drops white space and never joins across it, so a
    text's ids are its stretches' ids in a row."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        # The tokenizer lower-cases; doing so first finds more stretches in the
        # cache. Special tokens and composed characters depend on case.
        words = [(t.lower() if t.isascii() and b"<|" not in t else t).split() for t in texts]
        ids = [list(map(self.known.get, w)) for w in words]
        fresh = {word for w, found in zip(words, ids) if None in found for word, i in zip(w, found) if i is None}
        if fresh:
            self.known.update(self._encode_words(fresh))
            ids = [map(self.known.__getitem__, w) if None in found else found for w, found in zip(words, ids)]
        joined = [b"".join(i) for i in ids]
        if len(self.known) > CACHED_WORDS:
            for word in fresh:
                del self.known[word]
        return joined

    def _encode_words(self, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode many stretches per call, with a bar between them as a mark."""
        encode = lambda texts: self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        bar = encode(["|"])[0].ids
        plain = [w for w in words if b"|" not in w] if len(bar) == 1 else []
        runs = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        for run, encoding in zip(runs, encode([b" | ".join(run).decode("utf-8") for run in runs])):
            ids = np.array(encoding.ids, "<u4")
            packed, ends = ids.tobytes(), [*np.flatnonzero(ids == bar[0]).tolist(), len(ids)]
            start = 0
            for word, end in zip(run, ends):
                yield word, packed[4 * start : 4 * end]
                start = end + 1
        other = list(words.difference(plain))
        for word, encoding in zip(other, encode([w.decode("utf-8") for w in other])):
            yield word, np.array(encoding.ids, "<u4").tobytes()


def _word_ids(tokenizer_json: str) -> _WordIds:
    """The tokenizer of this Python worker, kept from task to task. Code comes
    with each task anew and keeps no state, so it is put among the modules."""
    kept = sys.modules.setdefault("_mailframe_tokenizers", ModuleType("_mailframe_tokenizers")).__dict__
    key = str(zlib.crc32(tokenizer_json.encode()))
    if key not in kept:
        kept[key] = _WordIds(tokenizer_json)
    return kept[key]


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON of a tokenizer file in `folder`, by default $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenized_pieces(
    documents: DataFrame, tokenizer_json: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Token counts and checksums of `documents` (doc_id, text).

    A document is its token ids and `end_id`; a null text counts as empty.
    Only a document longer than a sequence is cut, into pieces of
    `sequence_tokens` and a rest. The tokenizer must drop white space, as
    word-level vocabularies with word ends do. Returns PIECE_SCHEMA.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_ids(tokenizer_json)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            doc_ids, rows = batch["doc_id"].to_pylist(), []
            for first, last in passes(offsets):
                encoded = tokenizer.encode([data[offsets[i] : offsets[i + 1]].tobytes() for i in range(first, last)])
                for doc_id, ids in zip(doc_ids[first:last], encoded):
                    ids = memoryview(ids + end)
                    for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                        own = ids[at : at + 4 * sequence_tokens]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _NAMES[:5])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and the bins' fill.

    An item goes to the fullest bin that still takes it. Bins wait in one
    stack per free length, and a bit mask tells which stacks hold any.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fits := mask >> length:
            free = length + (fits & -fits).bit_length() - 1
            own = waiting[free].pop()
            if not waiting[free]:
                mask ^= 1 << free
        else:
            free, own = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = own, fill[own]
        fill[own] += length
        if free > length:
            waiting[free - length].append(own)
            mask |= 1 << (free - length)
    return bins, offsets, np.array(fill, np.int64)


def _packer(round_no: int, capacity: int, last: bool):
    def pack_block(table: pa.Table, first_bin: int) -> tuple[pa.Table, int]:
        # A lost task's work is done again: the order must not depend on the
        # order in which rows arrive.
        table = table.sort_by([(n, "ascending") for n in ("sequence_id", "offset", "doc_id", "piece", "ids_crc32")])
        old = table["sequence_id"].to_numpy()
        lengths = table["length"].to_numpy()
        starts = np.flatnonzero(np.diff(old, prepend=old[:1] - 1))
        item = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(old)))
        bins, offsets, fill = best_fit(np.add.reduceat(lengths, starts), capacity)
        columns = {
            "sequence_id": pa.array(bins[item] + first_bin),
            "offset": pa.array(table["offset"].to_numpy() + offsets[item]),
            "open": pa.array((fill < capacity - NEARLY_FULL)[bins[item]] & (not last)),
        }
        for name, values in columns.items():
            table = table.set_column(_NAMES.index(name), name, values)
        return table, first_bin + len(fill)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence numbers are unique by round, task and position in the task.
        next_bin = (round_no << 56) + (TaskContext.get().partitionId() << 32)
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            # Rows of one underfull bin arrive in one task but not in one
            # batch, so only the first round may pack in blocks.
            if round_no == 0 and rows >= PIECES_PER_TASK:
                table, next_bin = pack_block(pa.Table.from_batches(held), next_bin)
                yield from table.combine_chunks().to_batches()
                held, rows = [], 0
        if rows:
            table, next_bin = pack_block(pa.Table.from_batches(held), next_bin)
            yield from table.combine_chunks().to_batches()

    return pack


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place `pieces` (PIECE_SCHEMA, lengths from 1 to `sequence_tokens`) in as
    few sequences as best-fit packing finds.

    Returns each piece with `sequence_id` and its `offset` in the sequence;
    offsets leave no gaps. Rows that repeat are packed as often as they occur.
    """
    spark = pieces.sparkSession
    items = pieces.select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), F.lit(True).alias("open")
    )
    folder, done, tasks, last = scratch_path(spark, "packing"), [], None, False
    while True:
        items.mapInArrow(_packer(len(done), sequence_tokens, last), PACKED_SCHEMA).write.parquet(f"{folder}/{len(done)}")
        packed = spark.read.schema(PACKED_SCHEMA).parquet(f"{folder}/{len(done)}")
        done.append(packed.where("not open"))
        if last:
            break
        rest = packed.where("open")
        width = max(1, -(-rest.count() // PIECES_PER_TASK))
        # Where merging no longer needs fewer tasks, nothing else fits together.
        last = width == 1 or (tasks is not None and width >= tasks)
        tasks = width
        items = rest.repartition(width, "sequence_id")
    result = done[0]
    for packed in done[1:]:
        result = result.unionByName(packed)
    return result.drop("open")


def pack_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise `documents` (doc_id, text) and pack them; see `pack`."""
    spark = documents.sparkSession
    path = scratch_path(spark, "pieces")
    with arrow_batch_rows(spark, TEXTS_PER_BATCH):
        tokenized_pieces(documents, tokenizer_json, end_id, sequence_tokens).write.parquet(path)
    return pack(spark.read.schema(PIECE_SCHEMA).parquet(path), sequence_tokens)
