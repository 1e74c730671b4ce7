"""Documents packed into blocks, and the exchange of hashed keys between blocks.

Text operators that compare every stretch of text with every other document
work on blocks: a few megabytes of whole documents in one row.  Blocks are
written once to the shared checkpoint folder, so a block keeps its number when
a task is repeated.  Tasks hash their block's text with numpy and send sorted
keys to slices of the hash range; a slice sees equal keys of all blocks and
answers each block.  Nothing passes through the driver and no block or slice
grows with the number of copies of one text, because a block sends each
distinct key once or twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoframe.session import run_folder

BLOCK_BYTES = 2 << 20
SLICE_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).max

BLOCK_SCHEMA = "block long, n_bytes long, ids binary, ends binary, text binary, more binary"
KEYED_SCHEMA = "slice int, block long, payload binary"
ANSWER_SCHEMA = "block long, payload binary"

_RANDOM = np.random.default_rng(20240601)
BYTE_CODE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_UPPER = np.arange(ord("A"), ord("Z") + 1)
FOLDED_BYTE_CODE = BYTE_CODE.copy()
FOLDED_BYTE_CODE[_UPPER] = BYTE_CODE[_UPPER + 32]
STEP = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def write_blocks(docs: DataFrame, job: str, id_col: str = "doc_id", text_col: str = "text",
                 more: Column | None = None, folder: str | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack (id, text) rows into blocks and write them to `folder` or a new run folder.

    `more` is a string without newlines that travels with each row.
    Each text is followed by one newline.  A null text counts as empty; a null
    id counts as larger than every other id and comes back as null.
    """
    folder = folder or run_folder(docs.sparkSession, job)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.lit("").alias("more") if more is None else F.coalesce(more, F.lit("")).alias("more"))
    rows.mapInArrow(lambda batches: _pack(batches, block_bytes), BLOCK_SCHEMA).write.option("compression", "none").parquet(folder)
    return docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(folder)


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    squeeze = zstandard.ZstdCompressor(level=1)
    ids, texts, others, held = [], [], [], 0

    def row():
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
        data = b"\n".join(texts) + b"\n"
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()), "n_bytes": pa.array([len(data)], pa.int64()),
            "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
            "ends": pa.array([ends.tobytes()], pa.binary()),
            "text": pa.array([squeeze.compress(data)], pa.binary()),
            "more": pa.array([squeeze.compress("\n".join(others).encode())], pa.binary())})

    for batch in batches:
        for key, text, other in zip(batch.column(0).fill_null(NO_ID).to_numpy(), batch.column(1).cast(pa.large_binary()),
                                    batch.column(2).to_pylist(), strict=True):
            text = text.as_py() or b""
            if texts and held + len(text) > block_bytes:
                yield row()
                number += 1
                ids, texts, others, held = [], [], [], 0
            ids.append(key)
            texts.append(text)
            others.append(other)
            held += len(text) + 1
    if texts:
        yield row()


class Block:
    """One block read back: document ids, end offsets (newline included) and text bytes."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1]))
        self.text = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["text"]), np.uint8)
        self.more = row["more"]

    @classmethod
    def of(cls, texts: list[bytes]) -> Block:
        """A block of texts that each end with white space; ids are their places."""
        out = cls.__new__(cls)
        out.number, out.ids = 0, np.arange(len(texts))
        out.ends = np.cumsum([len(t) for t in texts])
        out.starts = np.concatenate(([0], out.ends[:-1]))
        out.text = np.frombuffer(b"".join(texts), np.uint8)
        return out

    def others(self) -> list[str]:
        """The string that came with each document."""
        return zstandard.ZstdDecompressor().decompress(self.more).decode().split("\n")

    def nullable_ids(self) -> pa.Array:
        return pa.array(self.ids, pa.int64(), mask=self.ids == NO_ID)


def slice_count(blocks: DataFrame) -> int:
    """Slices of the hash range, so many that a slice stays near SLICE_BYTES of text."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return int(total // SLICE_BYTES) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes evenly."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_FORWARD = _powers(STEP, 1 << 16)
_BACKWARD = _powers(pow(STEP, -1, 1 << 64), 1 << 16)


def words(text: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit code of every word; words are runs of bytes that are not ASCII white space.

    The text must end with white space.  With `fold`, A-Z count as a-z.
    """
    code = FOLDED_BYTE_CODE if fold else BYTE_CODE
    space = IS_SPACE[text]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(text) and not space[0]:
        edge = np.concatenate(([0], edge))
    start, end = edge[0::2], edge[1::2]
    out = np.zeros(len(start), np.uint64)
    # Polynomial sums over stretches of 32 Ki bytes keep the arrays in cache.
    first = 0
    while first < len(start):
        base = start[first]
        last = max(first + 1, int(np.searchsorted(end, base + (1 << 15), side="right")))
        size = int(end[last - 1] - base)
        forward, backward = (_FORWARD, _BACKWARD) if size < 1 << 16 else (
            _powers(STEP, size + 1), _powers(pow(STEP, -1, 1 << 64), size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(code[text[base:base + size]] * forward[:size], out=sums[1:])
        s, e = start[first:last] - base, end[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * backward[s]
        first = last
    return start, end, mix(out)


def grams(codes: np.ndarray, n: int, step: int = STEP) -> np.ndarray:
    """Code of every run of n consecutive codes, by doubling."""
    out, size, power, span = None, 0, codes, 1
    while True:
        if n & span:
            if out is None:
                out = power
            else:
                keep = max(0, len(codes) - (size + span) + 1)
                out = out[:keep] * np.uint64(pow(step, span, 1 << 64)) + power[size:size + keep]
            size += span
        if size == n:
            return out if len(codes) >= n else out[:0]
        keep = max(0, len(power) - span)
        power = power[:keep] * np.uint64(pow(step, span, 1 << 64)) + power[span:span + keep]
        span *= 2


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every n consecutive values."""
    if len(values) < n:
        return values[:0]
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (n - span)], values[n - span:]) if n > span else values


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as byte planes of their differences, which compress well."""
    values = values.astype(np.uint64, copy=False)
    steps = np.diff(values, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_planes(values: np.ndarray) -> bytes:
    """Any 64-bit integers as byte planes."""
    return np.ascontiguousarray(values.astype(np.int64, copy=False)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def by_slice(keys: np.ndarray, slices: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """Cut sorted keys below 2**bits into the slices of their range."""
    number = ((keys >> np.uint64(bits - 32)) * np.uint64(slices)) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(number[1:] != number[:-1]) + 1, [len(keys)]))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield int(number[a]), slice(int(a), int(b))


def map_blocks(blocks: DataFrame, each: Callable[[Block], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows (slice, block, payload) that `each` yields for every block."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch.slice(i, 1).to_pylist()[0])
                rows = list(each(block))
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int32()), pa.array([block.number] * len(rows), pa.int64()),
                    pa.array([r[1] for r in rows], pa.binary())], ["slice", "block", "payload"])

    return blocks.mapInArrow(run, schema)


def answer_slices(keyed: DataFrame, each: Callable[[list[bytes]], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """For every slice, the answers (block, payload) that `each` gives to the blocks' payloads."""

    def run(table: pa.Table) -> pa.Table:
        block = table.column("block").to_pylist()
        rows = list(each(table.column("payload").to_pylist()))
        return pa.table({"block": pa.array([block[i] for i, _ in rows], pa.int64()),
                         "payload": pa.array([p for _, p in rows], pa.binary())})

    return keyed.groupBy("slice").applyInArrow(run, ANSWER_SCHEMA)


def meet_blocks(blocks: DataFrame, answers: DataFrame, each: Callable[[Block, list[bytes]], pa.Table],
                schema: str) -> DataFrame:
    """`each` of every block with all answers given to it."""
    names = [part.split()[0] for part in schema.split(",")]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [each(Block(row), right.column("payload").to_pylist()) for row in left.to_pylist()]
        return pa.concat_tables(out).select(names)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)


# Count-min sketch over all blocks: DEPTH rows of 2**WIDTH_BITS cells.
DEPTH, WIDTH_BITS = 2, 40


def cells(codes: np.ndarray, row: int) -> np.ndarray:
    """The sketch cell of each code in one row of the sketch."""
    return mix(codes + np.uint64(row * 0x51ED27 + 1)) >> np.uint64(64 - WIDTH_BITS)


def sketch(codes: np.ndarray, owners: np.ndarray, slices: int, depth: int = DEPTH) -> Iterator[tuple[int, bytes]]:
    """One block's part of the sketch: each cell once, or twice if two owners share it.

    Only the difference between one document and several matters later, so
    counts stop at two.
    """
    for row in range(depth):
        cell = cells(codes, row)
        order = np.argsort(cell, kind="stable")
        cell, owner = cell[order], owners[order]
        first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else order
        if not len(first):
            continue
        shared = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        once = cell[first]
        both = np.repeat(once, 1 + shared)
        for number, part in by_slice(both, slices, WIDTH_BITS):
            yield number * depth + row, bytes([row]) + pack_sorted(both[part])


def merge_sketch(payloads: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Merge the parts of one slice; answer each block with its cells that count two or more."""
    parts = [unpack_sorted(p[1:]) for p in payloads]
    merged = np.sort(np.concatenate(parts))
    full = merged[1:][merged[1:] == merged[:-1]]
    for i, part in enumerate(parts):
        hit = part[contains(full, part)]
        if len(hit):
            yield i, payloads[i][:1] + pack_sorted(np.unique(hit))


def estimated_repeated(codes: np.ndarray, answers: list[bytes], depth: int = DEPTH) -> np.ndarray:
    """Whether the sketch estimates two or more documents for each code (never too low)."""
    out = np.ones(len(codes), bool)
    for row in range(depth):
        full = [unpack_sorted(a[1:]) for a in answers if a[0] == row]
        out &= contains(np.sort(np.concatenate(full)), cells(codes, row)) if full else False
    return out


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()
