"""Score texts with a hashed maximum-entropy language model trained on the corpus.

The model predicts a token's class from the two tokens before it: one feature
for the last token, one for the pair, and one that skips the last, each with a
weight for every class seen behind it.  Contexts are hashed to slots, about 64
for each token to learn from, so that hardly any two share one in a corpus of
any size.
Classes are ranges of token frequency with about equal shares of the corpus,
and a token has its share of its class.  Tokens seen at most once form one
class; tokens never seen count as one type in it, with the share that
Good-Turing estimation gives them.

Token counts are summed over slices of the hash range and sent back to the
blocks that asked.  Weights are kept in slices of the slots: a block asks for
those of its own contexts, runs gradient steps over its part of the training
text, and sends back what changed, which the slices average.  Blocks are large,
because every block needs the weights of the frequent words.  Training and
scoring take a part of the blocks at a time, and what a finished step leaves is
removed, so that the disk holds the weights for one part only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.llm import blocks as B
from cytoframe.session import remove_folder, run_folder, shuffles_released

CLASSES, ROUNDS = 24, 4
BLOCK_BYTES = 8 << 20  # a frequent word's weights are sent once to every block
BATCH, RATE = 4096, 0.5
PLACE_BITS = BATCH.bit_length()
BINS = 4 * 64  # quarter powers of two of a count
END = np.uint64(0x5EED)
STREAM = "block long, part int, ids binary, ends binary, classes binary, words binary, places binary, facts binary"
MODEL = "slice int, slots binary, classes binary, weights binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def in_training(ids: np.ndarray) -> np.ndarray:
    """Documents to learn from: crc32 of the id as text, modulo 7, is not 2 (a null id is an empty text)."""
    return np.array([zlib.crc32(b"" if i == B.NO_ID else str(i).encode()) % 7 != 2 for i in ids.tolist()], bool)


def tokens(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all tokens, an end after each document's words, and each token's document."""
    start, _, code = B.words(block.text, fold=True)
    owner = np.searchsorted(block.ends, start, side="right")
    every = np.full(len(code) + len(block.ids), END, np.uint64)
    every[np.arange(len(code)) + owner] = code
    return every, np.repeat(np.arange(len(block.ids)), np.bincount(owner, minlength=len(block.ids)) + 1)


def _count(block: B.Block, slices: int) -> Iterator[tuple[int, bytes]]:
    code, doc = tokens(block)
    known, at = np.unique(code, return_inverse=True)
    count = np.bincount(at, weights=in_training(block.ids)[doc], minlength=len(known)).astype(np.int64)
    for number, part in B.by_slice(known, slices):
        yield number, B.pack_sorted(known[part]) + B.pack_planes(count[part])


def _sum(key: tuple, table: pa.Table) -> pa.Table:
    """Corpus counts for each block's tokens, and the slice's histogram of counts under block -1."""
    parts = [(B.unpack_sorted(p[:len(p) // 2]), B.unpack_planes(p[len(p) // 2:])) for p in table.column("payload").to_pylist()]
    known, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    count = np.bincount(at, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)
    seen = count[count > 0]
    facts = np.stack([np.bincount(frequency_bin(seen), minlength=BINS), np.bincount(frequency_bin(seen), weights=seen, minlength=BINS).astype(np.int64)])
    number = key[0].as_py().to_bytes(8, "little")
    answers = [number + B.pack_planes(c) for c in np.split(count[at], np.cumsum([len(p[0]) for p in parts])[:-1])]
    return pa.table({"block": pa.array([*table.column("block").to_pylist(), -1], pa.int64()), "payload": pa.array([*answers, facts.tobytes()], pa.binary())})


def frequency_bin(count: np.ndarray) -> np.ndarray:
    return np.floor(4 * np.log2(np.maximum(count, 1))).astype(np.int64)


class Classes:
    """Class of each count and the token shares inside classes, from the histogram of counts."""

    def __init__(self, types: np.ndarray, mass: np.ndarray, classes: int = CLASSES):
        self.total, self.types = int(mass.sum()), int(types.sum())
        common = mass.copy()
        common[0] = 0
        before = np.cumsum(common) - common / 2
        self.of_bin = 1 + np.minimum(classes - 2, (before * (classes - 1) / max(1, common.sum())).astype(np.int64))
        self.of_bin[0] = 0
        self.mass = np.bincount(self.of_bin, weights=mass, minlength=classes)
        self.once = int(types[0])
        # A token seen twice or more stands for two sightings of a formerly rare one.
        self.unseen = (self.once + 1) / (self.once + 2 * int(types[frequency_bin(np.array([2]))[0]]) + 2)

    def share(self, count: np.ndarray) -> np.ndarray:
        """log10 of a token's probability inside its class."""
        own = self.mass[self.of_bin[frequency_bin(count)]]
        rare = np.where(count == 0, self.unseen if self.once else 1.0, (1 - self.unseen) / max(1, self.once))
        return np.log10(np.where(count <= 1, rare, count / np.maximum(own, 1)))


def _stream(block: B.Block, answers: list[bytes], classes: Classes) -> pa.Table:
    """The block's tokens as classes and places in its list of words, with sums that need no context."""
    code, doc = tokens(block)
    known, at = np.unique(code, return_inverse=True)
    parts = sorted(answers, key=lambda a: int.from_bytes(a[:8], "little"))
    count = np.concatenate([B.unpack_planes(a[8:]) for a in parts])[at]
    n = len(block.ids)
    size = np.bincount(doc, minlength=n)
    base = np.bincount(doc, np.log10(count + 1), n) - size * np.log10(classes.total + classes.types + 1)
    facts = np.stack([in_training(block.ids), np.bincount(doc, count > 0, n), base, np.bincount(doc, classes.share(count), n)])
    return pa.table({"block": [block.number], "part": pa.array([(block.number + (block.number >> 32)) % ROUNDS], pa.int32()),
                     "ids": [block.ids.tobytes()], "ends": [np.cumsum(size).tobytes()],
                     "classes": [classes.of_bin[frequency_bin(count)].astype(np.uint8).tobytes()],
                     "words": [B.pack_sorted(known)], "places": [at.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()],
                     "facts": [facts.astype(float).tobytes()]})


def slot_bits(n_tokens: int) -> int:
    """Bits of a slot number: 64 slots for each of the three contexts that a token can add."""
    return min(59, max(32, (3 * n_tokens).bit_length() + 6))


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order and each one's place among them, as np.unique gives them.

    Values with room for their positions in the lower bits are sorted together with them, which is several times as fast.
    """
    low = len(values).bit_length()
    if not len(values) or int(values.max()).bit_length() + low > 64:
        return np.unique(values, return_inverse=True)
    both = np.sort((values.astype(np.uint64) << np.uint64(low)) | np.arange(len(values), dtype=np.uint64))
    ordered = both >> np.uint64(low)
    new = np.append(True, ordered[1:] != ordered[:-1])
    place = np.empty(len(values), np.int64)
    place[(both & np.uint64((1 << low) - 1)).astype(np.int64)] = np.cumsum(new) - 1
    return ordered[new].astype(values.dtype), place


def features(row: dict, bits: int, training: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the block's contexts in order; three places in them for every token, its class, its document; the documents' facts.

    With `training`, only tokens of documents to learn from count.
    """
    ends = np.frombuffer(row["ends"], np.int64)
    size = np.diff(ends, prepend=0)
    known = np.append(B.unpack_sorted(row["words"]), np.uint64(0))  # the last one stands before a text
    at = np.ascontiguousarray(np.frombuffer(row["places"], np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)
    last, skip = np.full(len(at), len(known) - 1), np.full(len(at), len(known) - 1)
    last[1:], skip[2:] = at[:-1], at[:-2]
    start = ends - size
    last[start] = skip[start] = len(known) - 1
    skip[start[size > 1] + 1] = len(known) - 1
    target, doc = np.frombuffer(row["classes"], np.uint8), np.repeat(np.arange(len(ends)), size)
    facts = np.frombuffer(row["facts"]).reshape(4, -1)
    if training:
        take = facts[0][doc] > 0
        last, skip, target, doc = last[take], skip[take], target[take], doc[take]
    pair, of_pair = ranked(last * len(known) + skip)
    codes = [B.mix(known + np.uint64(1)), B.mix(known[pair // len(known)] * np.uint64(B.STEP) + known[pair % len(known)]), B.mix(known + np.uint64(2))]
    alone = [np.bincount(x, minlength=len(known)) > 0 for x in (last, skip)]
    slots, place = ranked(np.concatenate([codes[0][alone[0]], codes[1], codes[2][alone[1]]]) >> np.uint64(64 - bits))
    a, b = np.count_nonzero(alone[0]), np.count_nonzero(alone[0]) + len(pair)
    found = np.stack([place[np.cumsum(alone[0])[last] - 1], place[a + of_pair], place[b + np.cumsum(alone[1])[skip] - 1]])
    return slots, found, target, doc, facts


class Contexts:
    """Weights of a block's contexts for the classes seen behind each of them.

    Most contexts have one such class: one number is kept for them, and a row for all classes only for the others.
    `classes` has a set for each context, and `weights` a number for each member, in order.
    """

    def __init__(self, classes: np.ndarray, weights: np.ndarray, prior: np.ndarray):
        count = sizes(classes)
        self.shared = np.log(prior).astype(np.float32)
        self.row = np.where(count > 1, np.cumsum(count > 1), 0)  # row 0 stays empty
        self.many, self.alone = np.repeat(count > 1, count), count == 1
        self.seen = np.zeros((np.count_nonzero(count > 1) + 1, len(prior)), bool)
        self.seen[1:] = flags(classes[count > 1]).reshape(-1, 32)[:, :len(prior)]
        self.rows = np.zeros(self.seen.shape, np.float32)
        self.rows[self.seen] = weights[self.many]
        self.kind = np.where(self.alone, np.bitwise_count(classes - np.uint32(1)), 0).astype(np.int64)  # place of the only bit
        self.one = np.zeros(len(classes), np.float32)
        self.one[self.alone] = weights[~self.many]

    def weights(self) -> np.ndarray:
        """The present weights, in the order they were given in."""
        out = np.empty(len(self.many), np.float32)
        out[self.many], out[~self.many] = self.rows[self.seen], self.one[self.alone]
        return out

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        """Class probabilities of a batch of tokens with three contexts each."""
        out = self.rows.take(self.row[found[0]], axis=0)
        for name in found[1:]:
            out += self.rows.take(self.row[name], axis=0)
        out += self.shared
        flat, first = out.reshape(-1), np.arange(len(out)) * out.shape[1]
        for name in found:
            flat[first + self.kind[name]] += self.one[name]
        np.exp(np.clip(out, -80, 80, out=out), out=out)
        out /= (out @ np.ones(out.shape[1], np.float32))[:, None]
        return out

    def descend(self, found: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Gradient steps over one block's training tokens, batch by batch; how often each context was used."""
        used = np.zeros(len(self.row), np.int64)
        for at in range(0, len(target), BATCH):
            some, want = found[:, at:at + BATCH], target[at:at + BATCH]
            error = -self.probabilities(some)
            error[np.arange(len(want)), want] += 1
            # Every use of a context in the batch, sorted by context; the lower bits hold the token.
            both = np.sort(((some << PLACE_BITS) | np.arange(len(want))).ravel())
            name, token = both >> PLACE_BITS, both & ((1 << PLACE_BITS) - 1)
            first = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
            count = np.diff(first, append=len(name))
            own = name[first]
            used[own] += count
            step, row = (RATE / (count + 4)).astype(np.float32), self.row[own]
            self.one[own] += np.add.reduceat(error.reshape(-1)[token * error.shape[1] + self.kind[name]], first) * step * (row == 0)
            wide = np.flatnonzero(row)
            total = error.take(token[first[wide]], axis=0)  # all there is to add for a context that occurs once
            again = np.flatnonzero(count[wide] > 1)
            if len(again):
                size = count[wide[again]]
                total[again] = np.add.reduceat(error.take(token[ragged(first[wide[again]], size)], axis=0), np.cumsum(size) - size)
            total *= step[wide][:, None]
            total *= self.seen.take(row[wide], axis=0)
            self.rows[row[wide]] += total
        return used


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each pair, count numbers each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def planes(values: np.ndarray) -> bytes:
    """Numbers as all of their first bytes, then all of their second bytes and so on, which compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def flags(classes: np.ndarray) -> np.ndarray:
    """32 flags for each set of classes, which is a number with a bit for each class."""
    return np.unpackbits(classes.view(np.uint8), bitorder="little").view(bool)


def sets_of(seen: np.ndarray) -> np.ndarray:
    return np.packbits(seen, bitorder="little").view(np.uint32)


def sizes(classes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(classes).astype(np.int64)


def weights_of(stream: DataFrame, model: DataFrame, slices: int, bits: int, training: bool) -> DataFrame:
    """For every block, the weights of its contexts, one answer from each slice."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                slots = features(row, bits, training)[0]
                parts = [(n, B.pack_sorted(slots[part])) for n, part in B.by_slice(slots, slices, bits)]
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in parts], pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
                                                  pa.array([p for _, p in parts], pa.binary())], ["slice", "block", "payload"])

    def answer(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        known, classes, weights = held_slice(held)
        known, classes = np.append(known, np.uint64(1 << 63)), np.append(classes, np.uint32(0))  # the last one is no slot
        first, out = np.cumsum(sizes(classes)) - sizes(classes), []
        for payload in asked.column("payload"):
            slots = B.unpack_sorted(payload.as_py())
            at = np.searchsorted(known, slots)
            own = np.where(known[at] == slots, classes[at], np.uint32(0))
            out.append(key[0].as_py().to_bytes(8, "little") + zstandard.compress(
                len(slots).to_bytes(8, "little") + planes(own) + planes(weights[ragged(first[at], sizes(own))]), 1))
        return pa.table({"block": asked.column("block").cast(pa.int64()), "payload": pa.array(out, pa.binary())})

    return (stream.mapInArrow(ask, B.KEYED_SCHEMA).groupBy("slice").cogroup(model.groupBy("slice")).applyInArrow(answer, B.ANSWER_SCHEMA))


def held_slice(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of a slice of the model in order, their sets of classes and the weights; the slice is one row, or none before it has any."""
    slots, classes, weights = (held.column(name)[0].as_py() if held.num_rows else b"" for name in ("slots", "classes", "weights"))
    return B.unpack_sorted(slots), from_planes(classes, np.uint32), from_planes(weights, np.float16)


def own_weights(answers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The classes that the model has for each of a block's contexts, and their weights."""
    classes, weights = [np.zeros(0, np.uint32)], [np.zeros(0, np.float16)]
    for data in sorted(answers, key=lambda a: int.from_bytes(a[:8], "little")):
        data = zstandard.decompress(data[8:])
        n = int.from_bytes(data[:8], "little")
        classes.append(from_planes(data[8:8 + 4 * n], np.uint32))
        weights.append(from_planes(data[8 + 4 * n:], np.float16))
    return np.concatenate(classes), np.concatenate(weights)


def merged(changes: list[tuple[np.ndarray, ...]], held: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots, sets of classes and weights of a slice after the blocks' changes, each counted as often as the block used the context.

    A change is the slots, their sets of classes, the weights' changes and the numbers of uses.
    """
    known, place = ranked(np.concatenate([held[0], *(c[0] for c in changes)]))
    places = np.split(place, np.cumsum([len(held[0]), *(len(c[0]) for c in changes)])[:-1])
    union, uses = np.zeros(len(known), np.uint32), np.zeros(len(known), np.int64)
    union[places[0]] = held[1]
    for at, (_, classes, _, used) in zip(places[1:], changes, strict=True):
        union[at] |= classes
        uses[at] += used
    size = sizes(union)
    first = np.cumsum(size) - size

    def cells(at: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Where the weights for these classes of the contexts stand among all weights."""
        some = np.flatnonzero(flags(classes))
        to = at[some >> 5]
        return first[to] + np.bitwise_count(union[to] & ((np.uint32(1) << (some & 31).astype(np.uint32)) - np.uint32(1)))

    out = np.zeros(int(size.sum()))
    for at, (_, classes, change, used) in zip(places[1:], changes, strict=True):
        out[cells(at, classes)] += change * np.repeat(used, sizes(classes)).astype(float)
    out /= np.repeat(np.maximum(uses, 1), size)
    out[cells(places[0], held[1])] += held[2]
    return known, union, out.astype(np.float16)


def train(stream: DataFrame, prior: np.ndarray, folder: str, slices: int, bits: int) -> DataFrame:
    """Weights after each training text was seen once, a part of the blocks in every round.

    Each round adds the changes of its contexts' weights and writes the model anew.
    """
    spark = stream.sparkSession

    def learn(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            slots, found, target, _, _ = features(row, bits, training=True)
            classes, weights = own_weights(right.column("payload").to_pylist())
            held = flags(classes)
            seen = held.copy()
            for name in found:
                seen[name * 32 + target] = True
            before = np.zeros(np.count_nonzero(seen), np.float32)
            before[held[seen]] = weights
            classes = sets_of(seen)
            del held, seen, weights
            own = Contexts(classes, before, prior)
            used = own.descend(found, target)
            change = (own.weights() - before).astype(np.float16)
            ends = np.append(0, np.cumsum(sizes(classes)))
            for number, part in B.by_slice(slots, slices, bits):
                out.append((number, row["block"], zstandard.compress(
                    len(slots[part]).to_bytes(8, "little") + B.pack_sorted(slots[part]) + planes(used[part].astype(np.uint32)) + planes(classes[part])
                    + planes(change[ends[part.start]:ends[part.stop]]), 1)))
        return pa.table({"slice": pa.array([o[0] for o in out], pa.int32()), "block": pa.array([o[1] for o in out], pa.int64()),
                         "payload": pa.array([o[2] for o in out], pa.binary())})

    def average(key: tuple, changed: pa.Table, held: pa.Table) -> pa.Table:
        """The slice with the changes of all blocks."""
        changes = []
        for data in (zstandard.decompress(p.as_py()) for p in changed.column("payload")):
            n = int.from_bytes(data[:8], "little")
            slots, used, classes, change = (data[a:b] for a, b in pairwise([8, 8 + 8 * n, 8 + 12 * n, 8 + 16 * n, len(data)]))
            changes.append((B.unpack_sorted(slots), from_planes(classes, np.uint32), from_planes(change, np.float16), from_planes(used, np.uint32)))
        slots, classes, weights = merged(changes, held_slice(held))
        return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "slots": pa.array([B.pack_sorted(slots)], pa.binary()),
                         "classes": pa.array([planes(classes)], pa.binary()), "weights": pa.array([planes(weights)], pa.binary())})

    model = spark.createDataFrame([], MODEL)
    for turn in range(ROUNDS):
        part = stream.where(F.col("part") == turn)
        answers = weights_of(part, model, slices, bits, training=True)
        changes = part.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(learn, B.KEYED_SCHEMA)
        path = f"{folder}/model/{turn}" if turn < ROUNDS - 1 else f"{folder}/merged"
        (changes.groupBy("slice").cogroup(model.groupBy("slice")).applyInArrow(average, MODEL)
         .write.option("compression", "zstd").parquet(path))
        if turn:
            remove_folder(spark, f"{folder}/model/{turn - 1}")
        model = spark.read.schema(MODEL).parquet(path)
    remove_folder(spark, f"{folder}/model")
    return model


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: token counts, a unigram score and the model's log10 probability of the text.

    Null and empty texts consist of the end token.  Other columns are not returned.
    """
    with shuffles_released(docs.sparkSession):
        return _score(docs, id_col, text_col)


def _score(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    blocks = B.write_blocks(docs, "language-model", id_col, text_col, folder=f"{folder}/blocks", block_bytes=BLOCK_BYTES)
    slices = B.slice_count(blocks)
    (B.map_blocks(blocks, lambda b: _count(b, slices), B.KEYED_SCHEMA).groupBy("slice").applyInArrow(_sum, B.ANSWER_SCHEMA)
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.schema(B.ANSWER_SCHEMA).parquet(f"{folder}/counts")
    # BINS pairs of numbers, added up by position.
    total = (counts.where("block = -1").mapInArrow(_numbers, "i int, x long").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect())
    histogram = np.array([r["x"] for r in total] or [0] * 2 * BINS, np.int64).reshape(2, BINS)
    classes = Classes(*histogram)
    B.meet_blocks(blocks, counts.where("block >= 0"), lambda b, a: _stream(b, a, classes), STREAM).write.option("compression", "zstd").partitionBy("part").parquet(f"{folder}/stream")
    remove_folder(spark, f"{folder}/blocks")
    remove_folder(spark, f"{folder}/counts")
    stream = spark.read.schema(STREAM).parquet(f"{folder}/stream")
    prior = (classes.mass + 1) / (classes.mass + 1).sum()
    bits = slot_bits(classes.total)
    model = train(stream, prior, folder, slices, bits)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            _, found, target, doc, facts = features(row, bits)
            weights = Contexts(*own_weights(right.column("payload").to_pylist()), prior)
            own = np.concatenate([np.log10(weights.probabilities(found[:, a:a + BATCH])[np.arange(len(target[a:a + BATCH])), target[a:a + BATCH]])
                                  for a in range(0, len(target), BATCH)])
            ids = np.frombuffer(row["ids"], np.int64)
            out.append(pa.table({
                "doc_id": pa.array(ids, mask=ids == B.NO_ID), "held_out": pa.array(facts[0] == 0), "n_tokens": pa.array(np.bincount(doc), pa.int64()),
                "n_known": pa.array(facts[1].astype(np.int64)), "base_score": pa.array(facts[2]), "score": pa.array(facts[3] + np.bincount(doc, own))}))
        return pa.concat_tables(out)

    for number in range(ROUNDS):  # only the weights for one part of the blocks are on the move
        part = stream.where(F.col("part") == number)
        (part.groupBy("block").cogroup(weights_of(part, model, slices, bits, training=False).groupBy("block")).applyInArrow(run, SCORES)
         .write.parquet(f"{folder}/scores/{number}"))
    scored = spark.read.schema(SCORES).parquet(*(f"{folder}/scores/{number}" for number in range(ROUNDS)))
    return (scored.withColumn("train_tokens", F.lit(classes.total).cast("long"))
            .select(F.col("doc_id").alias(id_col), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("payload"):
            numbers = np.frombuffer(data.as_py(), np.int64)
            yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(len(numbers)), pa.int32()), "x": pa.array(numbers)})


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"))
