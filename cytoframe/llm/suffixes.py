"""Remove byte strings that an earlier document already holds, by merging sorted suffixes.

A byte goes if a 50-byte string over it also starts in a document with a
smaller id.  Suffixes start at anchors: each 50-byte string holds the place
where a hash of 16 bytes is smallest, so equal strings hold equal anchors and
about one byte in eighteen starts a suffix.  A sketch of the anchors drops
those found in one document only.

Every block sorts its suffixes (50 bytes from the anchor on, then the 34 before
it, backwards) and sends them as front-coded runs: each suffix names the length
it shares with the one before and carries only the rest.  Slices merge the runs
with a loser tree that keeps these shared lengths, so known prefixes are never
compared again.  The merged order puts equal anchors side by side and tells how
far each place matches an earlier document on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from cytoframe.llm import blocks as B

LENGTH, GRAM = 50, 16
BEFORE = LENGTH - GRAM
WIDTH = 88  # 50 bytes after, 34 before, 4 to fill the last of eleven 8-byte words
WORD = 8
OUTSIDE = 0xFF  # stands for bytes beyond the document; UTF-8 never uses it
STRETCH = 1 << 18
AT_ONCE = 1 << 14
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kept: bool = True) -> DataFrame:
    """One row per input row: byte counts, removed spans, digest and bytes of what stays.

    Null texts are empty.  Rows with equal ids never remove each other's bytes;
    a null id counts as the largest.  Strings are judged on the input.  Without
    `kept`, the kept bytes are null.  Other input columns are not returned.
    """
    blocks = B.write_blocks(docs, "repeated-bytes", id_col, text_col)
    slices = 4 * B.slice_count(blocks)  # suffixes take more room than keys

    def count(block: B.Block):
        place, code = anchors(block)
        return B.sketch(code, block.ids[np.searchsorted(block.ends, place, side="right")], slices, depth=1)

    def send(block: B.Block, answers: list[bytes]) -> pa.Table:
        rows = list(sorted_runs(block, answers, slices))
        return pa.table({"slice": pa.array([r[0] for r in rows], pa.int32()),
                         "block": pa.array([block.number] * len(rows), pa.int64()),
                         "payload": pa.array([r[1] for r in rows], pa.binary())})

    repeated = B.answer_slices(B.map_blocks(blocks, count, B.KEYED_SCHEMA), B.merge_sketch)
    matches = B.answer_slices(B.meet_blocks(blocks, repeated, send, B.KEYED_SCHEMA), match_runs)
    return B.meet_blocks(blocks, matches, lambda b, answers: _cut(b, answers, kept), SCHEMA)


def anchors(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of the 16 bytes with the smallest hash in each 50-byte string of a document."""
    text = block.text
    inside = np.ones(len(text), bool)
    for start, end in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
        inside[max(start, end - LENGTH):end] = False
    places, codes = [], []
    low = np.uint64((1 << 19) - 1)
    for at in range(0, len(text), STRETCH):
        code = B.mix(B.grams(B.BYTE_CODE[text[at:at + STRETCH + LENGTH - 1]], GRAM))
        least = B.sliding_min((code & ~low) | np.arange(len(code), dtype=np.uint64), LENGTH - GRAM + 1)
        least = least[inside[at:at + len(least)]]
        if len(least):
            place = np.unique((least[np.concatenate(([True], least[1:] != least[:-1]))] & low).astype(np.int64))
            places.append(place + at)
            codes.append(code[place])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(codes)[first]


def suffix_bytes(block: B.Block, place: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A row of WIDTH bytes for each anchor: text from it on, then the text before it backwards."""
    shift = np.concatenate((np.arange(LENGTH), -1 - np.arange(BEFORE)))
    at = place[:, None] + shift
    out = np.zeros((len(place), WIDTH), np.uint8)
    away = (at < block.starts[owner][:, None]) | (at >= block.ends[owner][:, None] - 1)
    out[:, :LENGTH + BEFORE] = np.where(away, OUTSIDE, block.text[np.clip(at, 0, len(block.text) - 1)])
    return out


def sorted_runs(block: B.Block, answers: list[bytes], slices: int) -> Iterator[tuple[int, bytes]]:
    """The block's suffixes at repeated anchors as one front-coded sorted run for each slice."""
    place, code = anchors(block)
    hit = B.estimated_repeated(code, answers, depth=1) if answers else np.zeros(len(place), bool)
    place, code = place[hit], code[hit]
    if not len(place):
        return
    owner = np.searchsorted(block.ends, place, side="right")
    rows = suffix_bytes(block, place, owner)
    number = ((code >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
    words = rows.view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], number))
    words, number, place, ids = words[order], number[order], place[order], block.ids[owner[order]]
    differ = words[1:] != words[:-1]
    shared = np.concatenate(([0], np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH // WORD)))
    cuts = np.concatenate(([0], np.flatnonzero(number[1:] != number[:-1]) + 1, [len(number)]))
    squeeze = zstandard.ZstdCompressor(level=3)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own = shared[a:b].astype(np.uint8)
        own[0] = 0
        rest = words[a:b][np.arange(WIDTH // WORD) >= own[:, None]].astype(">u8").tobytes()
        yield int(number[a]), squeeze.compress(b"".join((
            (b - a).to_bytes(8, "little"), own.tobytes(), B.pack_planes(place[a:b]), B.pack_planes(ids[a:b]), rest)))


def read_run(data: bytes) -> tuple[list[bytes], list[int], np.ndarray, np.ndarray]:
    """Suffixes, bytes shared with the one before, places and document ids of one run."""
    data = zstandard.ZstdDecompressor().decompress(data)
    n = int.from_bytes(data[:8], "little")
    shared = np.frombuffer(data, np.uint8, n, 8)
    place, ids = B.unpack_planes(data[8 + n:8 + 9 * n]), B.unpack_planes(data[8 + 9 * n:8 + 17 * n])
    words = np.zeros((n, WIDTH // WORD), ">u8")
    own = np.arange(WIDTH // WORD) >= shared[:, None]
    words[own] = np.frombuffer(data, ">u8", -1, 8 + 17 * n)
    source = np.maximum.accumulate(np.where(own, np.arange(n)[:, None], 0), axis=0)
    flat = np.take_along_axis(words, source, axis=0).tobytes()
    return [flat[i:i + WIDTH] for i in range(0, len(flat), WIDTH)], (shared.astype(int) * WORD).tolist(), place, ids


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs: the run of each output in order, and the bytes it shares with the output before.

    A loser tree over the runs' heads.  `share` holds what a head has in common
    with the last output: of two heads, the one that shares more comes first,
    and only heads that share equally much are compared, from there on.
    """
    count = 1
    while count < len(runs):
        count *= 2
    share = [0 if i < len(runs) and runs[i][0] else -1 for i in range(count)]  # -1: run is used up
    heads = [runs[i][0][0] if share[i] == 0 else b"" for i in range(count)]
    at = [0] * count
    losers = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        k = share[a]
        if k != share[b]:
            return (a, b) if k > share[b] else (b, a)
        if k < 0:
            return a, b
        x, y = heads[a], heads[b]
        while k < WIDTH and x[k:k + WORD] == y[k:k + WORD]:
            k += WORD
        if k >= WIDTH or x[k:k + WORD] < y[k:k + WORD]:
            share[b] = k
            return a, b
        share[a] = k
        return b, a

    level = list(range(count))
    while len(level) > 1:
        half = len(level) // 2
        pairs = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in pairs]
        level = [winner for winner, _ in pairs]
    best, order, shared = level[0], [], []
    while share[best] >= 0:
        order.append(best)
        shared.append(share[best])
        at[best] += 1
        strings, own = runs[best]
        if at[best] < len(strings):
            heads[best], share[best] = strings[at[best]], own[at[best]]
        else:
            share[best] = -1
        node = (best + count) >> 1
        while node:
            other = losers[node]
            if share[best] < share[other]:
                losers[node], best = best, other
            elif share[best] == share[other]:
                best, losers[node] = play(best, other)
            node >>= 1
    return order, shared


def match_runs(payloads: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """Merge one slice and tell each block the stretches that match an earlier document."""
    runs = [read_run(p) for p in payloads]
    order, shared = merge_runs([r[:2] for r in runs])
    order, shared = np.array(order), np.array(shared)
    # The k-th output of a run is its k-th suffix.
    by_run = np.argsort(order, kind="stable")
    entry = np.empty(len(order), np.int64)
    entry[by_run] = np.arange(len(order))
    place, ids = (np.concatenate([r[i] for r in runs])[entry] for i in (2, 3))
    first = np.flatnonzero(shared < WIDTH)  # of equal suffixes
    same = np.cumsum(shared < WIDTH) - 1
    least = np.minimum.reduceat(ids, first)
    strings = [runs[r][0] for r in range(len(runs))]
    starts = np.cumsum([0, *(len(s) for s in strings)])
    text = np.frombuffer(b"".join(strings[order[i]][entry[i] - starts[order[i]]] for i in first), np.uint8).reshape(-1, WIDTH)
    after = LENGTH - (text[:, :LENGTH] == OUTSIDE).sum(axis=1)
    before = BEFORE - (text[:, LENGTH:LENGTH + BEFORE] == OUTSIDE).sum(axis=1)
    left, right = partial_matches(text, np.cumsum(shared[first] < GRAM), least, before, after)
    whole = ids > least[same]
    begin = place - np.where(whole, before[same], left[same])
    size = place + np.where(whole, after[same], right[same]) - begin
    for run in range(len(runs)):
        mine = by_run[starts[run]:starts[run + 1]]
        mine = mine[size[mine] > 0]
        if len(mine):
            mine = mine[np.argsort(begin[mine])]
            yield run, size[mine].astype(np.uint8).tobytes() + B.pack_planes(begin[mine])


def partial_matches(text: np.ndarray, group: np.ndarray, least: np.ndarray, before: np.ndarray, after: np.ndarray):
    """How far each distinct suffix matches, left and right of its anchor, others with an earlier document.

    Only 50-byte strings over the anchor count; they all hold it, so those that
    match make one stretch.
    """
    left, right = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    edge = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    lone = np.minimum.reduceat(least, edge) == np.maximum.reduceat(least, edge)
    some = np.flatnonzero(~np.repeat(lone, np.diff(np.append(edge, len(group)))))
    # Groups are independent; some ten thousand suffixes at a time keep the arrays small.
    cuts = np.flatnonzero(np.diff(group[some]) != 0) + 1
    cuts = cuts[np.flatnonzero(np.diff(cuts // AT_ONCE, prepend=0))] if len(cuts) else cuts
    for own in np.split(some, cuts) if len(some) else ():
        _match_groups(text, group, least, before, after, own, left, right)
    return left, right


def _match_groups(text, group, least, before, after, some, left, right) -> None:
    """partial_matches for the suffixes `some`, whole groups, written into left and right."""
    line = BEFORE + LENGTH
    codes = []
    for at in range(0, len(some), 1 << 12):
        part = text[some[at:at + (1 << 12)]]
        flat = np.concatenate((part[:, line - 1:LENGTH - 1:-1], part[:, :LENGTH]), axis=1).ravel()
        code = B.grams(B.BYTE_CODE[flat], LENGTH)
        codes.append(code[np.arange(len(part))[:, None] * line + np.arange(BEFORE + 1)])
    shift = np.arange(BEFORE + 1)
    fits = (shift >= BEFORE - before[some][:, None]) & (shift + LENGTH <= BEFORE + after[some][:, None])
    row, shift = np.nonzero(fits)
    key = B.mix(B.mix(np.concatenate(codes)[fits] + group[some][row].astype(np.uint64)) + shift.astype(np.uint64))
    order = np.argsort(key)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    smallest = np.empty(len(key), np.int64)
    smallest[order] = np.minimum.reduceat(least[some][row][order], np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = smallest < least[some][row]
    np.maximum.at(left, some[row[hit]], BEFORE - shift[hit])
    np.maximum.at(right, some[row[hit]], shift[hit] + LENGTH - BEFORE)


def _cut(block: B.Block, answers: list[bytes], kept: bool) -> pa.Table:
    change = np.zeros(len(block.text) + 1, np.int32)
    for data in answers:
        n = len(data) // 9
        begin = B.unpack_planes(data[n:])
        np.add.at(change, begin, 1)
        np.subtract.at(change, begin + np.frombuffer(data, np.uint8, n), 1)
    gone = np.cumsum(change[:-1]) > 0
    first = gone.copy()
    first[1:] &= ~gone[:-1]
    stay = ~gone
    stay[block.ends - 1] = False  # the newlines between documents
    text = block.text[stay].tobytes()
    stop = np.cumsum(np.add.reduceat(stay.astype(np.int64), block.starts)).tolist()
    pieces = [text[a:b] for a, b in zip([0, *stop[:-1]], stop, strict=True)]
    return pa.table({
        "doc_id": block.nullable_ids(), "n_bytes": pa.array(block.ends - block.starts - 1, pa.int64()),
        "n_removed": pa.array(np.add.reduceat(gone.astype(np.int64), block.starts), pa.int64()),
        "n_spans": pa.array(np.add.reduceat(first.astype(np.int64), block.starts), pa.int64()),
        "kept_sha256": pa.array([B.sha256(p) for p in pieces], pa.string()),
        "kept": pa.array(pieces if kept else [None] * len(pieces), pa.binary())})


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document left after removing 50-byte strings of earlier documents."""
    return remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"), kept=False).drop("kept")
