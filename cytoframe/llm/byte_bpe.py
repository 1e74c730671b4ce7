"""Byte-level BPE encoding and decoding of whole texts.

Ranks come from a .tiktoken file; each match of the split pattern is encoded
alone.  Texts are cut into chunks that overlap.  Tasks split and encode chunks
in parallel, each as if a text began there; the chunks of a text are then
joined at the first split boundary that both neighbours found in their
overlap, from where on they must agree.  Texts of one chunk need no shuffle.
"""

from __future__ import annotations

import base64
import bisect
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 1 << 10


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, to be sent to the executors (about 1 MB for 50,000 ranks)."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(id, token_ids) for every input row.

    A null text counts as empty and gives no tokens.  Rows with null or
    repeated ids are encoded like any other.  Other columns are not returned.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), id_lists([bpe.encode_ordinary(t) for t in part.column(1).to_pylist()])],
                    ["id", "token_ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at in range(0, len(text), chunk):
                    yield pa.RecordBatch.from_pylist([{"id": key, "row": row, "at": at, "text": text[at:at + chunk + overlap]}],
                                                     schema=pa.schema([("id", batch.schema.field(0).type), ("row", pa.int64()),
                                                                       ("at", pa.int64()), ("text", pa.string())]))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            found = [encode_pieces(bpe, t) for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(id_lists([f[k] for f in found]) for k in range(3))],
                ["id", "row", "at", "text", "starts", "sizes", "token_ids"])

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda p: p["at"])
        ids = stitch(parts, chunk)
        if ids is None:  # one piece spans a whole overlap
            ids = encoding(ranks.value).encode_ordinary("".join(p["text"][:chunk] for p in parts))
        return pa.table({"id": table.column("id").slice(0, 1), "token_ids": id_lists([ids])})

    out = f"id {kind}, token_ids array<int>"
    one_chunk = F.char_length("text") <= chunk
    short = rows.where(one_chunk).mapInArrow(whole, out)
    cuts = (rows.where(~one_chunk).select("id", F.monotonically_increasing_id().alias("row"), "text")
            .mapInArrow(cut, f"id {kind}, row long, at long, text string").repartition("row", "at"))
    long = (cuts.mapInArrow(pieces, f"id {kind}, row long, at long, text string, starts array<int>, sizes array<int>, token_ids array<int>")
            .groupBy("row").applyInArrow(join, out))
    return short.unionByName(long).withColumnRenamed("id", id_col)


def id_lists(lists: list) -> pa.ListArray:
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    flat = np.concatenate([np.array(x, np.int32) for x in lists]) if lists else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def encode_pieces(bpe: tiktoken.Encoding, text: str) -> tuple[list[int], list[int], list[int]]:
    """Where each match of the split pattern starts, its number of tokens, and all tokens."""
    starts, sizes, ids, known = [], [], [], {}
    for match in regex.finditer(PATTERN, text):
        piece = match[0]
        if piece not in known:
            known[piece] = bpe.encode_ordinary(piece)
        starts.append(match.start())
        sizes.append(len(known[piece]))
        ids += known[piece]
    return starts, sizes, ids


def stitch(parts: list[dict], chunk: int) -> list[int] | None:
    """Tokens of all chunks in order, joined at boundaries that neighbours share; None if two never meet."""
    out: list[int] = []
    begin = 0  # first piece of the current chunk that counts
    for part, after in zip(parts, [*parts[1:], None], strict=True):
        starts, tokens = part["starts"], np.concatenate(([0], np.cumsum(part["sizes"], dtype=np.int64)))
        if after is None:
            out += part["token_ids"][tokens[begin]:]
            return out
        # The last two pieces may go on behind the chunk's end, so their starts alone are sure.
        shared = set(after["starts"])
        here = next((i for i in range(max(begin, bisect.bisect_left(starts, chunk)), len(starts) - 1)
                     if starts[i] - chunk in shared), None)
        if here is None:
            return None
        out += part["token_ids"][tokens[begin]:tokens[here]]
        begin = bisect.bisect_left(after["starts"], starts[here] - chunk)
    return out


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """The input with a binary column `decoded`: the tokens' bytes joined (null tokens: no bytes)."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks.value)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                data = [bpe.decode_bytes(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [])
                        for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema.fields)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")


def encoded_and_decoded(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    `tokenizers` is the folder with the rank file; TOKENIZER_DIR if not given.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(encode(docs, path), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
