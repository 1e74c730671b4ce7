"""Render conversations for training, with a loss mask on the tokens of assistant texts.

A turn is `<|turn|>role<|text|>text<|end|>`.  The three marks are single tokens.
Inside roles and texts a backslash is put between "<" and "|", also where
backslashes already stand there, and taken out again on reading.  A
conversation is rendered whole and encoded once; the tokens of a text are found
by binary search of its character span among the token offsets.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
VOCABULARY = "byte_bpe_50k.json"
_PARTS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of assistant texts in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _PARTS.findall(rendered)]


@functools.lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> Tokenizer:
    out = Tokenizer.from_str(vocabulary)
    out.add_special_tokens([TURN, TEXT, END])
    return out


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token lies in one of the spans; both are sorted, and marks end a token at every span's edge."""
    mask = np.zeros(len(offsets), bool)
    for first, last in np.searchsorted(offsets[:, 0], np.array(spans, np.int64).reshape(-1, 2)):
        mask[first:last] = True
    return mask


def format_conversations(turns: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per conv_id: formatted text, token_ids and loss_mask.

    Needs conv_id, turn, role and text; other columns are ignored.  Turns go by
    number, equal numbers by role and text, a null number first.  Null roles and
    texts are empty.  Rows without conv_id form one conversation.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = turns.sparkSession.sparkContext.broadcast(f.read())
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary.value)
        stream = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True))
        for key, group in itertools.groupby(stream, key=lambda r: r[0]):
            text, spans = render([(role, body) for _, role, body in group])
            encoded = encoder.encode(text, add_special_tokens=False)
            mask = loss_mask(np.array(encoded.offsets, np.int64).reshape(-1, 2), spans)
            yield pa.RecordBatch.from_pydict({"conv_id": [key], "formatted": [text], "token_ids": [encoded.ids], "loss_mask": [mask.tolist()]},
                                             schema=pa.schema([("conv_id", id_type), ("formatted", pa.string()),
                                                               ("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))]))

    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return rows.mapInArrow(run, f"conv_id {kind}, formatted string, token_ids array<int>, loss_mask array<boolean>")


def loss_texts(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """The input with `turns`, read back from the formatted text, and `loss_text`, decoded from the tokens under the mask."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = formatted.sparkSession.sparkContext.broadcast(f.read())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = tokenizer(vocabulary.value)
        for batch in batches:
            turns, texts = [], []
            for row in batch.select(["formatted", "token_ids", "loss_mask"]).to_pylist():
                turns.append([{"role": r, "text": t} for r, t in read_turns(row["formatted"])])
                runs = itertools.groupby(zip(row["loss_mask"], row["token_ids"], strict=True), key=lambda x: x[0])
                texts.append("".join(unescape(decoder.decode([i for _, i in run], skip_special_tokens=False)) for on, run in runs if on))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(texts, pa.string())],
                [*batch.schema.names, "turns", "loss_text"])

    return formatted.mapInArrow(run, f"{fields}, turns array<struct<role:string,text:string>>, loss_text string")


def conversation_digests(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Digests of what a reader of the formatted conversations gets back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return loss_texts(format_conversations(turns, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
