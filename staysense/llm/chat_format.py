"""Conversations as token ids with a mask of the tokens to learn from.

A conversation is rendered as one string, in which every role and every text
ends with the vocabulary's special token, and is encoded once. The turns to
learn from are then found among the tokens by binary search of their offsets.
As the special token never merges with its neighbours, a text begins and ends
where a token does, so the mask covers it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.llm.common import map_batches
from staysense.llm.token_packing import load_encoding

MARK = "<|endoftext|>"


def escape(text: str) -> str:
    """``text`` with a backslash more in everything that reads like a mark, so none is left in it."""
    return re.sub(r"<(\\*\|endoftext\|>)", r"<\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*\|endoftext\|>)", r"<\1", text)


def render(turns: list[tuple[str, str]], learn_from: str) -> tuple[str, np.ndarray]:
    """The conversation as one string, and the byte offsets at which the texts to learn from start and end."""
    parts = [escape(part) for turn in turns for part in turn]
    ends = np.cumsum([len(p.encode()) + len(MARK) for p in parts], dtype=np.int64)
    learnt = [2 * i + 1 for i, (role, _) in enumerate(turns) if role == learn_from]
    spans = np.stack([ends[[i - 1 for i in learnt]], ends[learnt] - len(MARK)]) if learnt else np.zeros((2, 0), np.int64)
    return "".join(p + MARK for p in parts), spans


def token_mask(lengths: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens, given their lengths in bytes, lie wholly inside one of the sorted spans."""
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends - lengths, spans[0]), np.searchsorted(ends, spans[1], "right")
    steps = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, np.maximum(first, last), -1)
    return np.cumsum(steps[:-1]) > 0


def format_conversations(
    turns: DataFrame, tokenizer: str, learn_from: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: (conv_id, formatted, ids, learn).

    ``tokenizer`` is the JSON file of a byte-level vocabulary whose special
    token is the mark. ``learn`` is true for the tokens of the texts whose
    role is ``learn_from``. Turns are put in order by number, then role and
    text; a null number comes first, a null role or text reads as an empty
    one, and repeated rows are turns of their own. Rows without a
    conversation form one together. An empty table gives no rows. A
    conversation has to fit into one row.
    """
    turns.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoding = load_encoding(SparkFiles.get(name))
        lengths = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        for batch in batches:
            for one in (batch.slice(i, 1) for i in range(len(batch))):
                roles, texts = (one.column("turns").flatten().field(c).to_pylist() for c in ("role", "text"))
                formatted, spans = render(list(zip(roles, texts)), learn_from)
                ids = np.array(encoding.encode(formatted, allowed_special="all"), np.int32)
                learn = pa.array([token_mask(lengths[ids], spans)], pa.list_(pa.bool_()))
                yield {"conv_id": one.column("conv_id"), "formatted": [formatted], "ids": pa.array([ids], pa.list_(pa.int32())), "learn": learn}

    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (role_col, "role")))
    whole = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role, text)))
    grouped = turns.groupBy(F.col(conv_col).cast("bigint").alias("conv_id")).agg(whole.alias("turns"))
    return map_batches(grouped, run, "conv_id bigint, formatted string, ids array<int>, learn array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """The turns again, from the ids alone: (conv_id, formatted_chars, parts, learnt).

    ``parts`` alternates roles and texts; ``learnt`` holds the texts under the
    mask, one per masked stretch that is not empty.
    """
    formatted.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoding = load_encoding(SparkFiles.get(name))
        for batch in batches:
            for conv, ids, learn in zip(batch.column("conv_id"), batch.column("ids"), batch.column("learn")):
                ids, learn = ids.values.to_numpy(), learn.values.to_numpy(zero_copy_only=False)
                whole = encoding.decode(ids.tolist())
                edges = np.flatnonzero(np.diff(learn, prepend=False, append=False))
                learnt = [encoding.decode(ids[a:b].tolist()) for a, b in zip(edges[::2], edges[1::2])]
                texts = {"parts": whole.split(MARK)[:-1], "learnt": learnt}
                yield {"conv_id": [conv.as_py()], "formatted_chars": [len(whole)]} | {k: pa.array([list(map(unescape, v))], pa.list_(pa.string())) for k, v in texts.items()}

    return map_batches(formatted.select("conv_id", "ids", "learn"), run, "conv_id bigint, formatted_chars bigint, parts array<string>, learnt array<string>")
