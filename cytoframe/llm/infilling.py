"""Texts rearranged so that a model learns to fill in their middle.

A text is cut into three at random unit boundaries, and the parts are written in
another order behind marks.  Every byte of a batch of texts gets a class: inside
a word, last of a word, white space or line end, and whether it continues a
character.  A wavelet matrix over these classes tells how many bytes of a class
precede a place.  Such ranks add up to the number of units, or of characters,
before any place, and a bisection on them finds the place where a unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoframe.llm.blocks import IS_SPACE

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INNER, WORD_END, SPACE, LINE_END, CONTINUATION = range(5)  # the last is added to the others
UNIT_ENDS = {"word": (WORD_END, WORD_END + CONTINUATION), "line": (LINE_END,)}
BATCH_BYTES = 4 << 20  # of text in one wavelet matrix, or one longer text
RESULT = "struct<n_units:bigint,prefix_chars:bigint,middle_chars:bigint,infilling:string>"


class WaveletMatrix:
    """Rank queries over a sequence of small numbers."""

    def __init__(self, values: np.ndarray, bits: int = 3):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(values) // 64 + 1, "<u8")
            packed.view(np.uint8)[:(len(values) + 7) // 8] = np.packbits(one, bitorder="little")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, before))
            values = np.concatenate((values[~one], values[one]))
        self.size = len(values)

    def rank(self, values: tuple[int, ...], place: np.ndarray) -> np.ndarray:
        """How often any of `values` occurs before each place."""
        return sum(self._rank(value, place) for value in values)

    def _rank(self, value: int, place: np.ndarray) -> np.ndarray:
        start, stop = np.zeros(1, np.int64), place
        for bit, packed, before in self.levels:
            ones = [before[p >> 6] + np.bitwise_count(packed[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                    for p in (start, stop)]
            if value >> bit & 1:
                zeros = self.size - before[-1]
                start, stop = zeros + ones[0], zeros + ones[1]
            else:
                start, stop = start - ones[0], stop - ones[1]
        return stop - start


def byte_classes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that end at `ends`."""
    space = IS_SPACE[text]
    last = np.append(space[1:], True)
    last[ends[ends > 0] - 1] = True
    out = np.where(space, np.where(text == ord("\n"), LINE_END, SPACE), np.where(last, WORD_END, INNER)).astype(np.uint8)
    return out + CONTINUATION * ((text & 0xC0) == 0x80).astype(np.uint8)


def cut_places(ranks: WaveletMatrix, unit: str, start: np.ndarray, end: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places behind the first `count` units of each text; a text with fewer ends there."""
    target = ranks.rank(UNIT_ENDS[unit], start) + count
    low, high = start.copy(), end.copy()
    while (low < high).any():
        middle = (low + high) // 2
        enough = ranks.rank(UNIT_ENDS[unit], middle) >= target
        high = np.where(enough, middle, high)
        low = np.where(enough | (low >= high), low, middle + 1)
    return low


def _rearranged(texts: pa.Array, form: pa.Array, draws: pa.Array, unit: str) -> pa.Array:
    edge = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2].slice(edge[0], edge[-1] - edge[0]) if edge[-1] > edge[0] else b""
    text = np.frombuffer(data, np.uint8)
    start, end = edge[:-1] - edge[0], edge[1:] - edge[0]
    classes = byte_classes(text, end)
    ranks = WaveletMatrix(classes)
    ended = np.isin(classes[end - 1], UNIT_ENDS[unit]) if len(text) else True
    units = ranks.rank(UNIT_ENDS[unit], end) - ranks.rank(UNIT_ENDS[unit], start) + ((end > start) & ~ended)
    draw = draws.flatten().to_numpy().reshape(-1, 2) % (units[:, None] + 1)
    first, second = (cut_places(ranks, unit, start, end, count) for count in (draw.min(axis=1), draw.max(axis=1)))
    continued = (INNER + CONTINUATION, WORD_END + CONTINUATION)
    at, one, two = (place - ranks.rank(continued, place) for place in (start, first, second))
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    out, whole = [], memoryview(text)
    for kind, a, b, c, d in zip(form.to_pylist(), start.tolist(), first.tolist(), second.tolist(), end.tolist(), strict=True):
        parts = {"plain": (whole[a:d],), "psm": (p, whole[a:b], s, whole[c:d], m, whole[b:c]), "spm": (s, whole[c:d], p, whole[a:b], m, whole[b:c])}
        out.append(b"".join(parts[kind]))
    plain = np.array(form.to_pylist(), object) == "plain"
    return pa.StructArray.from_arrays(
        [pa.array(units), pa.array(one - at, mask=plain), pa.array(two - one, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
        ["n_units", "prefix_chars", "middle_chars", "infilling"])


def _rearrange(text: Column, form: Column, draws: Column, unit: str) -> Column:

    @F.arrow_udf(RESULT)
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms, numbers in batches:
            texts = texts.cast(pa.large_binary())
            edge = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
            done, first = [], 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(edge, edge[first] + BATCH_BYTES, side="right")) - 1)
                done.append(_rearranged(*(column.slice(first, last - first) for column in (texts, forms, numbers)), unit))
                first = last
            yield pa.concat_arrays(done)

    return run(text, form, draws)


def rearrange(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "word", seed: int = 42,
              percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """The input with form, n_units, prefix_chars, middle_chars and infilling, the rearranged text.

    `percent` of the texts are rearranged, of these `suffix_first` percent as suffix,
    prefix, middle ("spm") and the others as prefix, suffix, middle ("psm").  The rest
    stay as they are ("plain"), as do empty texts and those that hold a mark.  Cuts lie
    behind a "word", which has the white space before it, or behind a "line".  Draws
    come from a hash of seed and id, so they don't change between runs; rows with
    equal ids, null ones too, share them.  A null text counts as empty.
    Columns of the new names in the input are replaced.
    """
    names = ["form", "n_units", "prefix_chars", "middle_chars", "infilling"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(code, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4))
    plain = (text == "") | (h3 % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    done = F.struct(form.alias("form"), _rearrange(text, form, F.array(h1, h2), unit).alias("r"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    out = docs.select(*kept, done.alias("infilling"))
    return out.select(*kept, "infilling.form", *(F.col(f"infilling.r.{name}") for name in names[1:]))


def restore(infilling: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    inner = F.substr(infilling, F.lit(4))
    second = F.when(form == "psm", SUFFIX).otherwise(PREFIX)
    first = F.call_function("substring_index", inner, second, F.lit(1))
    rest = F.substr(inner, F.char_length(first) + 4)
    other = F.substring_index(rest, MIDDLE, 1)
    middle = F.substr(rest, F.char_length(other) + 4)
    return F.when(form == "plain", infilling).when(form == "psm", F.concat(first, middle, other)).otherwise(F.concat(other, middle, first))


def infilling_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, part lengths and digests of every document, rearranged and restored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return rearrange(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("infilling", 256).alias("output_sha256"),
        F.sha2(restore(F.col("infilling"), F.col("form")), 256).alias("restored_sha256"))
