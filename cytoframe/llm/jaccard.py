"""Groups of documents whose word shingles are at least 75 % the same.

Sets of one size band split the hash domain into the same number of parts.  The
content of a part is a signature.  Two sets that differ in at most k shingles
differ in at most k parts, so of the first k + 1 parts that a set fills, in the
order of the domain, one is equal in both: similar sets share a signature.
A set sends a twelfth of its size more, so similar sets share that many more.

Equal sets count as one.  A signature pairs all sets that share it if they are
up to FEW, else each with the first one.  Pairs that share enough signatures are
compared exactly.

Only crowded sets, those with many common signatures, can have partners beyond
these.  Members of large families of copies are such sets, and short documents
around a common passage.  For them each shingle is a part, and parts are taken
from the rarest on, so the common passage comes last: similar sets share one of
their rarest quarter, and enough shingles after it.  Pairs that do, and that the
links so far leave apart, are compared too.
"""

from __future__ import annotations

import pickle
from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.llm import blocks as B
from cytoframe.llm.components import connect
from cytoframe.session import run_folder

SHINGLE_WORDS = 5
FEW = 8
AT_ONCE = 1 << 20  # pairs held before equal ones are added up
SPREAD = 0x9E3779B1  # members of one first set meet it in up to 64 places
DOCUMENTS = "block long, doc_id long, n_shingles long, code long"
FOUND = "kind int, target long, payload binary"
LINKS = "a long, b long"


def shingle_sets(block: B.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all documents in order, their documents, set sizes, and a code of each set."""
    start, _, code = B.words(block.text, fold=True)
    owner = np.searchsorted(block.ends, start, side="right")
    n = SHINGLE_WORDS
    runs = B.mix(B.grams(code, n))
    whole = np.flatnonzero(owner[:len(runs)] == owner[n - 1:]) if len(runs) else np.zeros(0, np.int64)
    shingle, doc = runs[whole], owner[whole]
    count = np.bincount(owner, minlength=len(block.ids))
    for i in np.flatnonzero((count > 0) & (count < n)):  # a short text is one shingle
        first = int(np.searchsorted(owner, i))
        shingle = np.append(shingle, B.mix(B.grams(code[first:first + count[i]], int(count[i])) + np.uint64(count[i])))
        doc = np.append(doc, i)
    order = np.argsort(doc, kind="stable")
    shingle, doc = shingle[order], doc[order]
    edge = np.cumsum(np.bincount(doc, minlength=len(block.ids)))
    for first, last in zip([0, *edge[:-1].tolist()], edge.tolist(), strict=False):  # far faster than one sort by two keys
        shingle[first:last].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    shingle, doc = shingle[new], doc[new]
    size = np.bincount(doc, minlength=len(block.ids))
    codes = np.zeros(len(block.ids), np.uint64)
    if len(doc):
        codes[size > 0] = B.mix(np.add.reduceat(B.mix(shingle + np.uint64(11)), np.flatnonzero(np.diff(doc, prepend=-1))))
    return shingle, doc, size, codes.view(np.int64)


def extra(size: np.ndarray) -> np.ndarray:
    """Signatures that similar sets share beyond the first."""
    return size // 12


def signatures(shingle: np.ndarray, doc: np.ndarray, size: np.ndarray):
    """Signatures and their documents; of two similar sets, at least 1 + extra(smaller size) are equal."""
    out = []
    allowed = size // 3  # most shingles in which a set differs from any similar one
    needed = allowed + 1 + extra(size)
    band = np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)
    for up in (0, 1):  # a larger partner may be in the next band
        pending = (size > 0) & ((up == 0) | (4 * size // 3 >= 2 << band))
        parts = np.maximum(1, (0.6 * (2 << (band + up))).astype(np.int64))
        for level in range(16):  # finer parts for sets that fill too few
            own = pending[doc]
            if not own.any():
                break
            h, d = shingle[own], doc[own]
            part = ((h >> np.uint64(32)) * parts[d].astype(np.uint64)) >> np.uint64(32)
            new = np.ones(len(d), bool)
            new[1:] = (d[1:] != d[:-1]) | (part[1:] != part[:-1])
            first = np.flatnonzero(new)
            d, part = d[first], part[first]
            content = np.add.reduceat(B.mix(h + np.uint64(23)), first)
            filled = np.bincount(d, minlength=len(size))
            rank = np.arange(len(d)) - (np.cumsum(filled) - filled)[d]
            take = rank < needed[d]
            mark = ((band[d] + up) * 16 + level).astype(np.uint64)
            out.append((B.mix(B.mix(content + part) + mark)[take], d[take]))
            pending &= filled < needed
            parts = np.minimum(parts * 4, 1 << 31)
    return tuple(np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _send(block: B.Block, answers: list[bytes], slices: int):
    if not answers:
        return
    shingle, doc, size, codes = shingle_sets(block)
    key, d = signatures(shingle, doc, size)
    hit = B.estimated_repeated(key, answers, depth=1)
    key, d = key[hit], d[hit]
    order = np.lexsort((codes[d], key))
    key, d = key[order], d[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (codes[d][1:] != codes[d][:-1])
    key, d = key[new], d[new]
    for number, part in B.by_slice(key, slices):
        own = np.unique(d[part])  # each document's facts once
        yield number, b"".join((
            (part.stop - part.start).to_bytes(8, "little"), len(own).to_bytes(8, "little"), B.pack_sorted(key[part]),
            np.searchsorted(own, d[part]).astype(np.uint16 if len(own) < 1 << 16 else np.uint32).tobytes(),
            codes[own].tobytes(), size[own].astype(np.uint32).tobytes()))


def _buckets(table: pa.Table):
    """Signature entries of one slice, sorted by signature and set: bucket starts, sets, sizes, blocks."""
    columns = []
    for number, data in zip(table.column("block").to_pylist(), table.column("payload").to_pylist(), strict=True):
        n, m = int.from_bytes(data[:8], "little"), int.from_bytes(data[8:16], "little")
        wide = 2 if m < 1 << 16 else 4
        at = 16 + 8 * n
        own = np.frombuffer(data, np.uint16 if wide == 2 else np.uint32, n, at)
        at += wide * n
        code, size = np.frombuffer(data[at:at + 8 * m], np.int64)[own], np.frombuffer(data[at + 8 * m:], np.uint32)[own]
        columns.append((B.unpack_sorted(data[16:16 + 8 * n]), code, size.astype(np.int64), np.full(n, number)))
    key, code, size, block = (np.concatenate(c) for c in zip(*columns, strict=True))
    order = np.lexsort((block, code, key))
    key, code = key[order], code[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (code[1:] != code[:-1])
    order = order[new]
    key, code, size, block = key[new], code[new], size[order], block[order]
    edge = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
    return edge, code, size, block


def _similar_sizes(size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 4 * np.minimum(size[a], size[b]) >= 3 * np.maximum(size[a], size[b])


def _requests(pairs: np.ndarray, need: np.ndarray, code: np.ndarray, group: np.ndarray, block: np.ndarray):
    """Tell the blocks that hold the sets of each pair their groups, and how many signatures they share here and need to share."""
    a, b, count = pairs
    rows = np.stack([code[a], code[b], count, need, group[a], group[b], block[a], block[b]], axis=1)
    for side in (0, 1):
        order = np.argsort(rows[:, 6 + side], kind="stable")
        own = rows[order]
        for some in np.split(own, np.flatnonzero(np.diff(own[:, 6 + side])) + 1) if len(own) else ():
            yield 0, int(some[0, 6 + side]), bytes([side]) + np.ascontiguousarray(some[:, :6]).tobytes()


def _count_pairs(pairs: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Add up the counts of equal pairs (two places and a count in each column), smaller code first."""
    a, b, count = pairs
    swap = code[a] > code[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    order = np.lexsort((code[b], code[a]))
    a, b, count = a[order], b[order], count[order]
    first = np.flatnonzero((np.diff(code[a], prepend=0) != 0) | (np.diff(code[b], prepend=0) != 0) | (np.arange(len(a)) == 0))
    return np.stack([a[first], b[first], np.add.reduceat(count, first)]) if len(first) else pairs


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table({"kind": pa.array([r[0] for r in rows], pa.int32()), "target": pa.array([r[1] for r in rows], pa.int64()),
                     "payload": pa.array([r[2] for r in rows], pa.binary())})


def _candidates(table: pa.Table, parts: int) -> pa.Table:
    """Pairs to compare (kind 0), and the sets of too common signatures (kind 1)."""
    edge, code, size, block = _buckets(table)
    length = np.diff(edge)
    lefts, rights = [], []
    for m in range(2, FEW + 1):
        first = edge[:-1][length == m]
        for i in range(m):
            for j in range(i + 1, m):
                lefts.append(first + i)
                rights.append(first + j)
    many = np.repeat(length > FEW, length)
    hub = np.repeat(edge[:-1], length)
    member = np.flatnonzero(many & (hub != np.arange(len(code))))
    a, b = np.concatenate([*lefts, hub[member]]), np.concatenate([*rights, member])
    fits = _similar_sizes(size, a, b)
    pairs = np.stack([a[fits], b[fits], np.ones(fits.sum(), np.int64)])
    pairs = _count_pairs(pairs, code)
    # Similar sets that are not both crowded share over a quarter of the extra signatures outside the common ones.
    out = list(_requests(pairs, extra(np.minimum(size[pairs[0]], size[pairs[1]])) // 4 + 1, code, code, block))
    common, first, count = np.unique(code[many], return_index=True, return_counts=True)
    place = common.view(np.uint64)
    for part, rows in B.by_slice(place[np.argsort(place)], parts) if len(common) else ():
        order = np.argsort(place)[rows]
        out.append((1, part, np.stack([common, count, size[many][first], block[many][first]])[:, order].tobytes()))
    return _table(out)


def _emit(block: B.Block, answers: list[bytes], parts: int) -> pa.Table:
    """Send the text of each set to where it meets those that share enough signatures, once for each place."""
    wanted = defaultdict(set)
    for side in (0, 1):
        rows = [np.frombuffer(data, np.int64, -1, 1).reshape(-1, 6) for data in answers if data[0] == side]
        if not rows:
            continue
        rows = np.concatenate(rows)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        first = np.flatnonzero(np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1))))
        enough = np.add.reduceat(rows[:, 2], first) >= rows[first, 3]
        for hub, member, _, _, *groups in rows[first[enough]].tolist():
            wanted[(hub ^ member % 64 * SPREAD) % parts].add((hub, member, *groups, member if side else hub))
    codes = shingle_sets(block)[3] if wanted else np.zeros(0, np.int64)
    index = dict(zip(codes[::-1].tolist(), range(len(codes) - 1, -1, -1), strict=True))
    squeeze = zstandard.ZstdCompressor(level=3)
    rows = []
    for part, pairs in wanted.items():
        texts = {own: block.text[block.starts[index[own]]:block.ends[index[own]]].tobytes() for own in {p[-1] for p in pairs}}
        rows.append((part, squeeze.compress(pickle.dumps(([p[:-1] for p in pairs], texts)))))
    return pa.table({"slice": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block.number] * len(rows), pa.int64()),
                     "payload": pa.array([r[1] for r in rows], pa.binary())})


def _verify(table: pa.Table) -> pa.Table:
    """Links between groups of sets, through sets with 75 % of their union in common.

    Pairs whose groups are linked already, directly or through others here, are not
    compared: there are fewer links than groups, whatever the number of pairs.
    """
    pairs, texts = set(), {}
    for data in table.column("payload").to_pylist():
        some, more = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
        pairs.update(some)
        texts |= more
    sets, every = {}, list(texts)
    for names in (every[i:i + 256] for i in range(0, len(every), 256)):
        joined = [texts.pop(name) for name in names]
        one = B.Block.of(joined)
        shingle, doc, size, _ = shingle_sets(one)
        for name, own in zip(names, np.split(shingle, np.cumsum(size)[:-1]), strict=True):
            sets[name] = own
    links, joined = [], {}

    def first_of(group):
        while group in joined:
            group = joined[group]
        return group

    for a, b, *groups in sorted(pairs):
        one, other = map(first_of, groups)
        if one == other:
            continue
        x, y = sets[a], sets[b]
        common = int(B.contains(x, y).sum())
        if 100 * common >= 75 * (len(x) + len(y) - common):
            joined[max(one, other)] = min(one, other)
            links.append(groups)
    return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})


def _compare(blocks: DataFrame, requests: DataFrame, parts: int) -> DataFrame:
    texts = B.meet_blocks(blocks, requests.select(F.col("target").alias("block"), "payload"), lambda b, a: _emit(b, a, parts), B.KEYED_SCHEMA)
    return texts.groupBy("slice").applyInArrow(_verify, LINKS)


def _crowded(left: pa.Table, right: pa.Table) -> pa.Table:
    """Name to each block its sets built mainly of common signatures, with their labels."""
    if not left.num_rows:
        return _table([])
    code, count, size, block = np.concatenate([np.frombuffer(p, np.int64).reshape(4, -1) for p in left.column("payload").to_pylist()], axis=1)
    known, first, at = np.unique(code, return_index=True, return_inverse=True)
    bound = np.bincount(at, weights=count) > extra(size[first]) // 2
    label = dict(zip(right.column("node").to_pylist(), right.column("label").to_pylist(), strict=True))
    known, block = known[bound], block[first][bound]
    labels = np.array([label.get(c, c) for c in known.tolist()], np.int64)
    return _table([(2, int(b), np.stack([known, labels])[:, block == b].tobytes()) for b in np.unique(block)])


def _shingles_of(block: B.Block, answers: list[bytes]) -> pa.Table:
    """Codes, labels, sizes and shingles of the block's crowded sets."""
    rows = []
    if answers:
        code, label = np.concatenate([np.frombuffer(a, np.int64).reshape(2, -1) for a in answers], axis=1)
        shingle, doc, size, codes = shingle_sets(block)
        every, first = np.unique(codes, return_index=True)
        own = first[np.searchsorted(every, code)]
        order = np.argsort(own)
        rows.append(pickle.dumps((code[order], label[order], size[own[order]], shingle[np.isin(doc, own)])))
    return pa.table({"block": pa.array([block.number] * len(rows), pa.int64()), "payload": pa.array(rows, pa.binary())})


def _levels(payloads: list[bytes]):
    """Tell each block how common its shingles are among crowded sets, in quarter powers of two; 0 is once."""
    keys = [B.unpack_sorted(p[:len(p) // 12 * 8]) for p in payloads]
    counts = np.concatenate([np.frombuffer(p, np.uint32, -1, len(p) // 12 * 8) for p in payloads])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    level = (4 * np.log2(np.bincount(at, weights=counts))).astype(np.uint8)[at]
    for i, own in enumerate(np.split(level, np.cumsum([len(k) for k in keys])[:-1])):
        yield i, keys[i][:1].tobytes() + own.tobytes()


def _rarest(left: pa.Table, right: pa.Table, slices: int) -> pa.Table:
    """Send each crowded set's rarest shingles, with the number of its shingles from there on."""
    levels = sorted(right.column("payload").to_pylist(), key=lambda a: int.from_bytes(a[:8], "little"))
    rows = []
    for number, data in zip(left.column("block").to_pylist(), left.column("payload").to_pylist(), strict=True):
        code, label, size, shingle = pickle.loads(data)
        level = np.frombuffer(b"".join(a[8:] for a in levels), np.uint8)[np.unique(shingle, return_inverse=True)[1]]
        doc = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((shingle, level, doc))
        onward = np.repeat(np.cumsum(size), size) - np.arange(len(doc))
        take = (4 * onward >= 3 * size[doc]) & (level[order] > 0)
        key, d, onward = shingle[order][take], doc[take], onward[take]
        order = np.argsort(key)
        facts = np.stack([code[d], label[d], size[d], onward])[:, order]
        rows += [(part, number, B.pack_sorted(key[order][own]) + facts[:, own].tobytes()) for part, own in B.by_slice(key[order], slices)]
    return pa.table({"slice": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([r[1] for r in rows], pa.int64()),
                     "payload": pa.array([r[2] for r in rows], pa.binary())})


def _rest(table: pa.Table) -> pa.Table:
    """Pairs of crowded sets that share a rare shingle, may share enough after it, and are not linked so far."""
    data = table.column("payload").to_pylist()
    key = np.concatenate([B.unpack_sorted(p[:len(p) // 5]) for p in data])
    facts = np.concatenate([np.frombuffer(p, np.int64, -1, len(p) // 5).reshape(4, -1) for p in data], axis=1)
    block = np.repeat(table.column("block").to_numpy(), [len(p) // 40 for p in data])
    order = np.lexsort((facts[2], key))
    key, block, (code, label, size, onward) = key[order], block[order], facts[:, order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    last = np.append(first[1:], len(key))
    mixed = np.minimum.reduceat(label, first) != np.maximum.reduceat(label, first)
    rows, held = [np.zeros((3, 0), np.int64)], 0
    for start, stop in zip(first[mixed].tolist(), last[mixed].tolist(), strict=True):
        # Similar sets have 3/7 of the sum of their sizes in common; the larger partner follows the smaller.
        end = start + np.searchsorted(size[start:stop], 7 * onward[start:stop] // 3 - size[start:stop], side="right")
        for i in (start + np.flatnonzero(end > np.arange(start, stop) + 1)).tolist():
            other = np.arange(i + 1, end[i - start])
            other = other[(label[other] != label[i]) & (7 * onward[other] >= 3 * (size[i] + size[other]))]
            if len(other):
                rows.append(np.stack([np.full(len(other), i), other, np.ones(len(other), np.int64)]))
                held += len(other)
            if held > AT_ONCE:
                rows, held = [_count_pairs(np.concatenate(rows, axis=1), code)], 0
    pairs = _count_pairs(np.concatenate(rows, axis=1), code)
    return _table(list(_requests(pairs, np.ones(pairs.shape[1], np.int64), code, label, block)))


def _more_links(blocks: DataFrame, crowded: DataFrame, slices: int, folder: str) -> DataFrame:
    """Links between crowded sets that had none."""
    B.meet_blocks(blocks, crowded.select(F.col("target").alias("block"), "payload"), _shingles_of, B.ANSWER_SCHEMA).write.parquet(f"{folder}/crowded")
    sets = blocks.sparkSession.read.schema(B.ANSWER_SCHEMA).parquet(f"{folder}/crowded")

    def tally(batches):
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                key, count = np.unique(pickle.loads(data)[3], return_counts=True)
                rows = [(part, B.pack_sorted(key[own]) + count[own].astype(np.uint32).tobytes()) for part, own in B.by_slice(key, slices)]
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([number] * len(rows), pa.int64()),
                    "payload": pa.array([r[1] for r in rows], pa.binary())})

    levels = B.answer_slices(sets.mapInArrow(tally, B.KEYED_SCHEMA), _levels)
    rarest = sets.groupBy("block").cogroup(levels.groupBy("block")).applyInArrow(lambda a, b: _rarest(a, b, slices), B.KEYED_SCHEMA)
    _compare(blocks, rarest.groupBy("slice").applyInArrow(_rest, FOUND), slices).write.parquet(f"{folder}/more")
    return blocks.sparkSession.read.schema(LINKS).parquet(f"{folder}/more")


def group_links(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(links, node and label): links that hold groups of similar sets together, and the group of each linked set, by codes of sets."""
    spark = blocks.sparkSession
    folder = run_folder(spark, "similar-documents")
    slices = 4 * B.slice_count(blocks)  # pairs take more room than keys

    def count(block: B.Block):
        shingle, doc, size, codes = shingle_sets(block)
        key, d = signatures(shingle, doc, size)
        return B.sketch(key, codes[d], slices, depth=1)

    def send(block: B.Block, answers: list[bytes]) -> pa.Table:
        rows = list(_send(block, answers, slices))
        return pa.table({"slice": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block.number] * len(rows), pa.int64()),
                         "payload": pa.array([r[1] for r in rows], pa.binary())})

    repeated = B.answer_slices(B.map_blocks(blocks, count, B.KEYED_SCHEMA), B.merge_sketch)
    B.meet_blocks(blocks, repeated, send, B.KEYED_SCHEMA).write.parquet(f"{folder}/signatures")
    shared = spark.read.schema(B.KEYED_SCHEMA).parquet(f"{folder}/signatures")
    shared.groupBy("slice").applyInArrow(lambda table: _candidates(table, slices), FOUND).write.parquet(f"{folder}/found")
    found = spark.read.schema(FOUND).parquet(f"{folder}/found")
    _compare(blocks, found.where("kind = 0"), slices).write.parquet(f"{folder}/links")
    links = spark.read.schema(LINKS).parquet(f"{folder}/links")
    labels = connect(links)

    # The part of the code's range that B.by_slice gives.
    part = F.shiftright(F.shiftrightunsigned("node", 32) * slices, 32)
    crowded = (found.where("kind = 1").groupBy("target")
               .cogroup(labels.withColumn("target", part).groupBy("target")).applyInArrow(_crowded, FOUND))
    more = _more_links(blocks, crowded, slices, folder)
    if more.limit(1).count():
        links = links.unionByName(more).distinct()
        labels = connect(links)
    return links, labels


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, and component_id, the smallest id reachable by links.

    ASCII case is ignored.  Texts without words, null ones too, are linked with
    nothing.  A null id counts as the largest.  Other columns are not returned.
    """
    spark = docs.sparkSession
    blocks = B.write_blocks(docs, "similar-documents", id_col, text_col)

    def describe(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                block = B.Block(batch.slice(i, 1).to_pylist()[0])
                _, _, size, codes = shingle_sets(block)
                yield pa.RecordBatch.from_pydict({"block": pa.array(np.full(len(size), block.number)), "doc_id": pa.array(block.ids),
                                                  "n_shingles": pa.array(size, pa.int64()), "code": pa.array(codes, mask=size == 0)})

    folder = run_folder(spark, "shingle-sets")
    blocks.mapInArrow(describe, DOCUMENTS).write.parquet(folder)
    each = spark.read.schema(DOCUMENTS).parquet(folder)
    _, labels = group_links(blocks)
    # A block asks once for each of its distinct sets, so copies of one text don't meet in one task.
    asked = each.where("code IS NOT NULL").groupBy("block", "code").agg(F.min("doc_id").alias("least"))
    named = asked.join(labels, asked.code == labels.node, "left").withColumn("label", F.coalesce("label", "code"))
    least = named.groupBy("label").agg(F.min("least").alias("component"))
    answers = named.join(least, "label").select("block", "code", "component")
    no_id = F.lit(B.NO_ID)
    grouped = each.join(answers, ["block", "code"]).unionByName(each.where("code IS NULL").withColumn("component", F.col("doc_id")))
    return grouped.select(F.nullif("doc_id", no_id).alias(id_col), "n_shingles", F.nullif("component", no_id).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
