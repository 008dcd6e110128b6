"""A reader of personal-mailbox files (PST) that yields rows while it reads.

It covers what Outlook has written since 2003: Unicode files with 512-byte pages
and without encoding. A file is a tree of nodes; a node's data holds either
properties or a table, both kept in a small heap. Only the parts that a folder or
message needs are read, from any seekable file.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import lru_cache
from struct import iter_unpack, unpack_from
from typing import BinaryIO

PAGE = 512
ROOT_FOLDER = 0x122
RECIPIENTS = 0x692
# Last five bits of a node id: what the node is.
SUBFOLDERS, MESSAGES = 0x0D, 0x0E
# Property ids, and the types whose value lies in the property itself.
CLASS, SUBJECT, SUBMITTED, SENDER, BODY, MESSAGE_ID = 0x001A, 0x0037, 0x0039, 0x0C1F, 0x1000, 0x1035
RECIPIENT_TYPE, NAME, ADDRESS = 0x0C15, 0x3001, 0x3003
SHORT, LONG, FLOAT, BOOLEAN = 0x0002, 0x0003, 0x0004, 0x000B
TIME, TEXT, BYTES_TEXT = 0x0040, 0x001F, 0x001E


class MailboxError(ValueError):
    """The file is no mailbox that can be read."""


class _Heap:
    """The items that a node's data blocks hold, and the trees among them."""

    def __init__(self, blocks: list[bytes], kind: int):
        if not blocks or blocks[0][2:4] != bytes([0xEC, kind]):
            raise MailboxError("a node does not hold what it should")
        self.blocks = blocks
        self.root = unpack_from("<I", blocks[0], 4)[0]

    def item(self, place: int) -> bytes:
        block = self.blocks[place >> 16]
        index = unpack_from("<H", block)[0] + 2 + 2 * (place >> 5 & 0x7FF)
        start, end = unpack_from("<HH", block, index)
        return block[start:end]

    def records(self, place: int) -> Iterator[bytes]:
        """The records of the tree whose header lies at `place`, by key."""
        key, rest, levels, root = unpack_from("<BBBI", self.item(place), 1)

        def below(at: int, level: int) -> Iterator[bytes]:
            data, size = self.item(at), key + (rest if level == 0 else 4)
            for start in range(0, len(data), size):
                record = data[start : start + size]
                if level:
                    yield from below(unpack_from("<I", record, key)[0], level - 1)
                else:
                    yield record

        return below(root, levels) if root else iter(())


class _Mailbox:
    def __init__(self, file: BinaryIO):
        self.file = file
        header = self._read(0, 564)
        if header[:4] != b"!BDN" or header[8:10] != b"SM":
            raise MailboxError("not a mailbox file")
        if unpack_from("<H", header, 10)[0] != 23 or header[513]:
            raise MailboxError("a mailbox version or encoding that is not supported")
        self.nodes, self.data = unpack_from("<Q", header, 224)[0], unpack_from("<Q", header, 240)[0]
        self.page = lru_cache(4096)(lambda at: self._read(at, PAGE))

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        data = self.file.read(size)
        if len(data) < size:
            raise MailboxError("the file ends too early")
        return data

    def _find(self, at: int, key: int) -> bytes:
        """The entry of `key` in the tree of pages that starts at `at`."""
        while True:
            page = self.page(at)
            count, size, level = page[488], page[490], page[491]
            entries = [page[i * size : (i + 1) * size] for i in range(count)]
            fitting = [e for e in entries if unpack_from("<Q", e)[0] <= key]
            if not fitting or level == 0 and unpack_from("<Q", fitting[-1])[0] != key:
                raise MailboxError("a node or block is missing")
            if level == 0:
                return fitting[-1]
            at = unpack_from("<Q", fitting[-1], 16)[0]

    def _block(self, block: int) -> bytes:
        at, size = unpack_from("<QH", self._find(self.data, block & ~1), 8)
        return self._read(at, size)

    def blocks(self, block: int) -> Iterator[bytes]:
        """The data below a block id, whose second bit marks lists of blocks."""
        data = self._block(block) if block else b""
        if block & 2:
            for (child,) in iter_unpack("<Q", data[8 : 8 + 8 * unpack_from("<H", data, 2)[0]]):
                yield from self.blocks(child)
        elif data:
            yield data

    def _inner_nodes(self, block: int) -> dict[int, tuple[int, int]]:
        """Data and inner nodes of the nodes inside a node."""
        if not block:
            return {}
        data = self._block(block)
        level, count = unpack_from("<BH", data, 1)
        if level:
            children = iter_unpack("<QQ", data[8 : 8 + 16 * count])
            return {k: v for _, child in children for k, v in self._inner_nodes(child).items()}
        return {node & 0xFFFFFFFF: (own, inner) for node, own, inner in iter_unpack("<QQQ", data[8 : 8 + 24 * count])}

    def node(self, node: int) -> tuple[int, dict[int, tuple[int, int]]]:
        own, inner = unpack_from("<QQ", self._find(self.nodes, node), 8)
        return own, self._inner_nodes(inner)

    def _value(self, kind: int, raw: bytes, heap: _Heap, inner: dict[int, tuple[int, int]]):
        if kind in (SHORT, LONG, FLOAT, BOOLEAN):
            return int.from_bytes(raw[: 2 if kind == SHORT else 4], "little", signed=True)
        place = unpack_from("<I", raw)[0]
        if place & 0x1F:
            data = b"".join(self.blocks(inner[place][0]))
        else:
            data = heap.item(place) if place else b""
        if kind == TEXT:
            return data.decode("utf-16-le", "replace")
        if kind == BYTES_TEXT:
            return data.decode("cp1252", "replace")
        if kind == TIME and len(data) == 8:
            # Tenths of microseconds since 1601.
            return datetime(1601, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=unpack_from("<Q", data)[0] // 10)
        return data

    def properties(self, own: int, inner: dict[int, tuple[int, int]], wanted: tuple[int, ...]) -> list:
        """The values of the `wanted` properties of a node; None where missing."""
        heap = _Heap(list(self.blocks(own)), 0xBC)
        found = {}
        for record in heap.records(heap.root):
            name, kind = unpack_from("<HH", record)
            if name in wanted:
                found[name] = self._value(kind, record[4:], heap, inner)
        return [found.get(name) for name in wanted]

    def rows(self, own: int, inner: dict[int, tuple[int, int]], wanted: tuple[int, ...] = ()) -> Iterator[list]:
        """The rows of a table node in order: row id and the `wanted` columns."""
        heap = _Heap(list(self.blocks(own)), 0x7C)
        info = heap.item(heap.root)
        bits_at, size, index, place = unpack_from("<HHII", info, 6)
        columns = {d[1]: d for d in iter_unpack("<HHHBB", info[22 : 22 + 8 * info[1]])}
        if not place:
            return
        valid = {unpack_from("<I", record)[0] for record in heap.records(index)}
        parts = self.blocks(inner[place][0]) if place & 0x1F else [heap.item(place)]
        # A row never runs over the end of its block.
        for part in parts:
            for start in range(0, len(part) - size + 1, size):
                row = part[start : start + size]
                values = [unpack_from("<I", row)[0]]
                if values[0] not in valid:  # deleted
                    continue
                for name in wanted:
                    kind, _, at, width, bit = columns.get(name, (0, 0, 0, 0, 0))
                    there = width and row[bits_at + bit // 8] >> (7 - bit % 8) & 1
                    values.append(self._value(kind, row[at : at + width], heap, inner) if there else None)
                yield values


def read_mailbox(file: BinaryIO) -> Iterator[tuple[str, tuple]]:
    """Rows of a mailbox file, as mailframe.operators.mailbox_files takes them:
    ('folder', …), ('item', …) and ('recipient', …). Any fault raises."""
    box = _Mailbox(file)
    waiting, seen = [(ROOT_FOLDER, None, 0)], set()
    while waiting:
        folder, parent, position = waiting.pop()
        if folder in seen:
            raise MailboxError("a folder lies inside itself")
        seen.add(folder)
        (name,) = box.properties(*box.node(folder), (NAME,))
        yield "folder", (folder, parent, position, name or "")
        own = folder & ~0x1F
        waiting += [(row[0], folder, i) for i, row in enumerate(box.rows(*box.node(own | SUBFOLDERS)))]
        for i, (item,) in enumerate(box.rows(*box.node(own | MESSAGES))):
            data, inner = box.node(item)
            kind, subject, sent, sender, body, message_id = box.properties(
                data, inner, (CLASS, SUBJECT, SUBMITTED, SENDER, BODY, MESSAGE_ID)
            )
            if subject and subject[0] == "\x01":  # a mark, and the length of the prefix
                subject = subject[2:]
            yield "item", (item, folder, i, kind or "", message_id, subject, body, sender, sent)
            if RECIPIENTS in inner:
                table, inside = inner[RECIPIENTS]
                rows = box.rows(table, box._inner_nodes(inside), (ADDRESS, NAME, RECIPIENT_TYPE))
                for n, (_, address, shown, type_code) in enumerate(rows):
                    yield "recipient", (item, n, address, shown, type_code or 0)
