"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Each document gets a 64-bit fingerprint of its word shingles; near copies
differ in few bits. To find all pairs within the radius without comparing
everything with everything, the 64 bits are cut into `radius + 2` blocks: two
fingerprints within the radius agree on at least two whole blocks, so they
share one of the shards that are keyed by a pair of blocks.

In a shard a BK-tree holds the fingerprints, children keyed by their Hamming
distance to the parent, and a search follows only the edges within the radius
of the probe's own distance. A shard with many fingerprints is split into
chunks, and each chunk's tree is sent to the probes of every other chunk, so no
task holds more than two chunks. A tree reports only links that join
something new; large groups of copies then give as many links as members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailframe.llm.texts import TEXTS_PER_BATCH, text_bytes
from mailframe.operators.graph import component_labels
from mailframe.session import arrow_batch_rows, cut_lineage, scratch_path

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
CHUNK = 2048


def text_fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are separated by ASCII white space, with A-Z lower-cased. Shingles
    count as often as they occur; a text with fewer words than a shingle is
    one shingle, and one without words has fingerprint 0. A bit is set when
    over half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(words_per_shingle, len(words))
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 16):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        octets = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """`text_fingerprint` of a text column; null counts as empty."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array(
            [text_fingerprint(data[a:b].tobytes(), words_per_shingle) for a, b in zip(offsets[:-1], offsets[1:])],
            pa.int64(),
        )

    return fingerprints(text)


class BKTree:
    """Fingerprints by Hamming distance: a node's children are keyed by their
    distance to it."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored value at most `radius` bits from `value`."""
        stack = [self.root] if self.root else []
        while stack:
            own, children = stack.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                yield own
            stack.extend(child for edge, child in children.items() if distance - radius <= edge <= distance + radius)


def _linker(radius: int):
    """Arrow function from shards (stored, probes) to links (a, b) that join
    all fingerprints of a shard within the radius."""
    mask = (1 << 64) - 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for stored, probes in zip(batch["stored"].to_pylist(), batch["probes"].to_pylist()):
                tree, group = BKTree(), {}

                def find(x: int) -> int:
                    while group.setdefault(x, x) != x:
                        group[x] = x = group[group[x]]
                    return x

                for value in stored:
                    tree.add(value & mask)
                for value in probes or stored:
                    for near in tree.within(value & mask, radius):
                        a, b = find(value & mask), find(near)
                        if a != b:
                            group[a] = b
                            left.append(value)
                            right.append(near - (1 << 64) if near >> 63 else near)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return link


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all `fingerprints` (fingerprint, distinct) at
    most `radius` bits apart; not every such pair has a link of its own."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for pair in combinations(range(blocks), blocks - radius):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in pair)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    value = F.col("fingerprint")
    shards = fingerprints.select(
        value,
        F.explode(F.array(*(F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))).alias("shard"),
    )
    sizes = shards.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    cells = (
        shards.join(sizes, "shard")
        .select("shard", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
        .groupBy("shard", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .agg(
            F.collect_list(F.when(F.col("own") == F.least("own", "other"), F.col("fingerprint"))).alias("stored"),
            F.collect_list(F.when(F.col("own") > F.col("other"), F.col("fingerprint"))).alias("probes"),
        )
        .select("stored", "probes")
    )
    return cells.mapInArrow(_linker(radius), "a long, b long").distinct()


def near_duplicates(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group `documents` (doc_id, text) whose fingerprints are linked by steps
    of at most `radius` bits.

    Returns one row per input row: doc_id, fingerprint (long) and
    component_id, the smallest doc_id of the group. Texts without words share
    fingerprint 0 and are linked like any other. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "fingerprints")
    with arrow_batch_rows(spark, TEXTS_PER_BATCH):
        documents.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = component_labels(near_links(distinct.select("fingerprint"), radius))
    members = cut_lineage(distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")
    ))
    firsts = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return prints.join(members.join(firsts, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
