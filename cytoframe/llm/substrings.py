"""Remove word passages that an earlier document already holds.

A window is a number of consecutive words of one document.  A word goes if a
window over it also starts in a document with a smaller id.

Two passes find such windows without shuffling all of them.  The first merges
count-min sketches of the blocks: a window is counted in the cell of its
smallest shorter word run, so equal windows share a cell, neighbours mostly
share theirs, and the estimate is never below the true number of documents.
The second groups exactly, by 96-bit keys, only windows estimated repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from cytoframe.llm import blocks as B

WINDOW_WORDS = 13
SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, more string"


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                            text_col: str = "text", texts: bool = True, more: Column | None = None) -> DataFrame:
    """One row per input row: word counts, a digest of the words that stay, and the text that stays.

    The digest is of kept words joined by one space; kept_text has the white
    space of the input.  `more` is a string column without newlines to return.  Null texts count as empty.  Rows with
    equal ids never remove each other's words; a null id counts as the largest.
    Without `texts`, kept_text is null.  Other input columns are not returned.
    """
    blocks = B.write_blocks(docs, "repeated-windows", id_col, text_col, more)
    slices = B.slice_count(blocks)
    counted = B.map_blocks(blocks, lambda b: _count(b, window, slices), B.KEYED_SCHEMA)
    repeated = B.answer_slices(counted, B.merge_sketch)

    def send(block: B.Block, answers: list[bytes]) -> pa.Table:
        rows = list(_send(block, answers, window, slices))
        return pa.table({"slice": pa.array([r[0] for r in rows], pa.int32()),
                         "block": pa.array([block.number] * len(rows), pa.int64()),
                         "payload": pa.array([r[1] for r in rows], pa.binary())})

    grouped = B.answer_slices(B.meet_blocks(blocks, repeated, send, B.KEYED_SCHEMA), _group)
    return B.meet_blocks(blocks, grouped, lambda b, answers: _keep(b, answers, window, texts), SCHEMA)


def _windows(block: B.Block, n: int):
    """Words, and of every window inside one document its first word and document."""
    start, end, code = B.words(block.text)
    owner = np.searchsorted(block.ends, start, side="right")
    first = np.flatnonzero(owner[:max(0, len(owner) - n + 1)] == owner[n - 1:]) if len(owner) >= n else np.zeros(0, np.int64)
    return start, end, code, owner, first


def _short(code: np.ndarray, n: int, first: np.ndarray) -> np.ndarray:
    """The smallest code among the word runs of half a window's length inside each window."""
    size = n // 2
    return B.sliding_min(B.mix(B.grams(code, size)), n - size + 1)[first]


def _count(block: B.Block, n: int, slices: int) -> Iterator[tuple[int, bytes]]:
    _, _, code, owner, first = _windows(block, n)
    short, ids = _short(code, n, first), block.ids[owner[first]]
    new = np.ones(len(short), bool)
    new[1:] = (short[1:] != short[:-1]) | (ids[1:] != ids[:-1])
    return B.sketch(short[new], ids[new], slices)


def _keys(code: np.ndarray, n: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """96 bits that name each window's word sequence."""
    return B.mix(B.grams(code, n)[first]), B.mix(B.grams(code, n, 0xC2B2AE3D27D4EB4F)[first]) >> np.uint64(32)


def _send(block: B.Block, answers: list[bytes], n: int, slices: int) -> Iterator[tuple[int, bytes]]:
    """Distinct windows estimated repeated, with the smallest document of the block that holds them."""
    if not answers:
        return
    _, _, code, owner, first = _windows(block, n)
    first = first[B.estimated_repeated(_short(code, n, first), answers)]
    if not len(first):
        return
    key, more = _keys(code, n, first)
    ids = block.ids[owner[first]]
    order = np.lexsort((ids, more, key))
    key, more, ids = key[order], more[order], ids[order]
    new = np.concatenate(([True], (key[1:] != key[:-1]) | (more[1:] != more[:-1])))
    key, more, low = key[new], more[new], ids[new]
    high = np.maximum.reduceat(ids, np.flatnonzero(new))
    for number, part in B.by_slice(key, slices):
        size = part.stop - part.start
        yield number, b"".join((size.to_bytes(8, "little"), B.pack_sorted(key[part]), more[part].astype(np.uint32).tobytes(),
                                B.pack_planes(low[part]), B.pack_planes(high[part] - low[part])))


def _group(payloads: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Tell each block the smallest document of those of its windows that begin in a smaller one."""
    columns = []
    for data in payloads:
        n = int.from_bytes(data[:8], "little")
        low = B.unpack_planes(data[8 + 12 * n:8 + 20 * n])
        columns.append((B.unpack_sorted(data[8:8 + 8 * n]), np.frombuffer(data, np.uint32, n, 8 + 8 * n), low,
                        B.unpack_planes(data[8 + 20 * n:]) + low))
    key, more, low, high = (np.concatenate(c) for c in zip(*columns, strict=True))
    order = np.lexsort((more, key))
    k, m = key[order], more[order]
    new = np.concatenate(([True], (k[1:] != k[:-1]) | (m[1:] != m[:-1])))
    least = np.empty(len(key), np.int64)
    least[order] = np.minimum.reduceat(low[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    at = 0
    for i, column in enumerate(columns):
        part = slice(at, at + len(column[0]))
        at = part.stop
        hit = high[part] > least[part]
        if hit.any():
            size = int(hit.sum())
            yield i, b"".join((size.to_bytes(8, "little"), B.pack_sorted(key[part][hit]),
                               more[part][hit].tobytes(), B.pack_planes(least[part][hit])))


def _keep(block: B.Block, answers: list[bytes], n: int, texts: bool) -> pa.Table:
    start, end, code, owner, first = _windows(block, n)
    gone = np.zeros(len(start) + 1, np.int32)
    if answers:
        sizes = [int.from_bytes(a[:8], "little") for a in answers]
        key = np.concatenate([B.unpack_sorted(a[8:8 + 8 * s]) for a, s in zip(answers, sizes, strict=True)])
        more = np.concatenate([np.frombuffer(a, np.uint32, s, 8 + 8 * s) for a, s in zip(answers, sizes, strict=True)])
        least = np.concatenate([B.unpack_planes(a[8 + 12 * s:]) for a, s in zip(answers, sizes, strict=True)])
        order = np.argsort(key, kind="stable")
        key, more, least = key[order], more[order], least[order]
        own, own_more = _keys(code, n, first)
        ids = block.ids[owner[first]]
        at = np.searchsorted(key, own)
        hit = np.zeros(len(own), bool)
        open_ = np.flatnonzero((at < len(key)) & (key[np.minimum(at, len(key) - 1)] == own))
        while len(open_):  # more than one step only where 64 bits of different windows agree
            a = at[open_]
            same = more[a] == own_more[open_]
            hit[open_[same]] = ids[open_[same]] > least[a[same]]
            open_ = open_[~same]
            at[open_] += 1
            open_ = open_[at[open_] < len(key)]
            open_ = open_[key[at[open_]] == own[open_]]
        np.add.at(gone, first[hit], 1)
        np.subtract.at(gone, first[hit] + n, 1)
    gone = np.cumsum(gone[:-1]) > 0
    docs = len(block.ids)
    kept_start, kept_end = start[~gone], end[~gone]
    # Keep the bytes of kept words and one following white-space byte as a space.
    change = np.zeros(len(block.text) + 1, np.int8)
    change[kept_start] += 1
    change[kept_end + 1] -= 1
    held = np.cumsum(change[:-1], dtype=np.int8) > 0
    text = block.text.copy()
    text[kept_end] = 32
    text = text[held].tobytes()
    sizes = np.add.reduceat(held.astype(np.int64), block.starts) if docs else []
    stop = np.cumsum(sizes)
    pieces = [text[b - s:max(b - s, b - 1)] for s, b in zip(sizes, stop, strict=True)]
    return pa.table({
        "doc_id": block.nullable_ids(),
        "n_words": pa.array(np.bincount(owner, minlength=docs), pa.int64()),
        "n_removed": pa.array(np.bincount(owner[gone], minlength=docs), pa.int64()),
        "kept_sha256": pa.array([B.sha256(p) for p in pieces], pa.string()),
        "kept_text": pa.array(_texts(block, start[gone], end[gone]) if texts else [None] * docs, pa.string()),
        "more": pa.array(block.others(), pa.string())})


def _texts(block: B.Block, start: np.ndarray, end: np.ndarray) -> list[str]:
    """The documents without the given words and the white-space byte after each."""
    change = np.zeros(len(block.text) + 1, np.int8)
    change[start] += 1
    last = np.isin(end, block.ends - 1)  # the newline after a document is not its own
    change[end + ~last] -= 1
    stay = np.cumsum(change[:-1], dtype=np.int8) == 0
    stay[block.ends - 1] = False
    text = block.text[stay].tobytes()
    stop = np.cumsum(np.add.reduceat(stay.astype(np.int64), block.starts)).tolist()
    return [text[a:b].decode() for a, b in zip([0, *stop[:-1]], stop, strict=True)]


def repeated_windows_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document left after removing 13-word passages of earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_windows(docs, texts=False).drop("kept_text", "more")
