"""Tokenized documents packed into fixed-length training sequences.

Only lengths decide how well pieces pack, and there are at most as many
lengths as tokens in a sequence. So the plan is made on the histogram of
lengths: for each length, longest first, the exact complement is looked up as
a single, pair or triple of available lengths, and what finds no exact
partner is packed best-fit. The plan is then joined back to the pieces by
length and rank.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysense.llm.common import Index, map_batches, stage

SEQUENCE_TOKENS = 1024
END_ID = 2
KNOWN_WORDS = 400_000
"""Words a task remembers the ids of before it starts afresh, to bound its memory."""

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, special = whole["model"], {t["content"]: t["id"] for t in whole["added_tokens"] if t["special"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Bytes without a printable character of their own are written as the characters from 256 on.
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    ranks = {bytes(letters[c] for c in token): model["vocab"][token] for token in [*letters, *merged]}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordCache:
    """Token ids of texts, with each distinct word encoded once.

    A single space between two other characters always starts a new token,
    so a text's ids are those of its first word and of each later word with
    its space. Texts with any other white space next to a space are encoded
    directly. Special tokens spelled out in a text get their own ids, or with
    ``special=False`` are ordinary text.
    """

    def __init__(self, encoding: tiktoken.Encoding, special: bool = True) -> None:
        self.encoding = encoding
        self.allowed = "all" if special else frozenset()
        self.lengths = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int32)
        self.clear()

    def clear(self) -> None:
        self.index = Index()
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.odd = np.zeros(0, bool)

    def ids_of(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special=self.allowed, disallowed_special=()), np.int32)

    def learn(self, words: list[str]) -> None:
        """Encode new words in one call and cut the ids where the words end."""
        odd = [not w[1:] or w[1].isspace() or w[-1].isspace() for w in words]
        plain = [" x" if o else w for w, o in zip(words, odd)]
        ids = self.ids_of("".join(plain))
        token_ends = np.cumsum(self.lengths[ids])
        word_ends = np.cumsum([len(w.encode()) for w in plain])
        self.starts = np.concatenate([self.starts, len(self.ids) + 1 + np.searchsorted(token_ends, word_ends)])
        self.ids = np.concatenate([self.ids, ids])
        self.odd = np.concatenate([self.odd, np.array(odd, bool)])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if len(self.index) > KNOWN_WORDS:
            self.clear()
        known = len(self.index)
        # First words are told apart by a space, which no other word has.
        split = [text.split(" ") for text in texts]
        rows = []
        for words in split:
            words[0] = " " + words[0]
            rows.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
        if len(self.index) > known:
            new = list(self.index)[known:]
            # They follow a line break instead of a space, which is a token of its own and is cut off below.
            self.learn(["\n" + w[1:] if w[:1] == " " else " " + w for w in new])
        for text, row in zip(texts, rows):
            if self.odd[row].any():
                yield self.ids_of(text)
                continue
            starts, n = self.starts[row], self.starts[row + 1] - self.starts[row]
            ends = np.cumsum(n)
            yield self.ids[np.repeat(starts - ends + n, n) + np.arange(ends[-1])][1:]


def pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Every whole text as pieces of at most ``max_tokens`` ids, the end id included.

    Returns doc_id, piece, start, length, ids_crc32 and, with ``with_ids``,
    the ids themselves. Only longer documents are cut, so that all pieces but
    the first are full. ``part`` and ``rank`` number the pieces of one length
    within a task. A null or empty text is the end id alone; repeated rows
    are packed as often as they occur.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint" + ", ids array<int>" * with_ids
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        cache, part, ranks = WordCache(load_encoding(SparkFiles.get(name))), TaskContext.get().partitionId(), np.zeros(max_tokens + 1, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(start, 1000).columns)
                out = {f.split()[0]: [] for f in schema.split(", ")}
                for doc_id, ids in zip(doc_ids, cache.encode(texts)):
                    ids = np.append(ids, end_id).astype("<u4")
                    cuts = [0, *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row = [doc_id, piece, a, b - a, zlib.crc32(ids[a:b]), part, int(ranks[b - a]), ids[a:b].astype(np.int32)]
                        ranks[b - a] += 1
                        for column, value in zip(out.values(), row):
                            column.append(value)
                yield out

    return map_batches(docs.select(F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))), run, schema)


def token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Every row as ``row`` with the number of its text's tokens, ``tokens``.

    No token is added, and special tokens spelled out in a text are ordinary
    text. A null text has none.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(load_encoding(SparkFiles.get(name)), special=False)
        for batch in batches:
            parts = (batch.slice(start, 1000).to_pylist() for start in range(0, len(batch), 1000))
            yield pa.array([len(ids) for texts in parts for ids in cache.encode(texts)], pa.int64())

    return docs.select(F.struct("*").alias("row"), count(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("tokens"))


def complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap`` exactly, the longest first."""
    if free[gap]:
        return (gap,)
    for first in range(gap - 1, gap // 3, -1):
        if not free[first]:
            continue
        rest = gap - first
        if rest <= first and free[rest] > (rest == first):
            return first, rest
    for first in range(gap - 2, (gap - 1) // 3, -1):
        if not free[first]:
            continue
        rest = gap - first
        second = np.arange(min(first, rest - 1), (rest - 1) // 2, -1)
        third = rest - second
        fits = (free[second] > (second == first)) & (free[third] > (third == first).astype(int) + (third == second))
        if fits.any():
            at = int(np.argmax(fits))
            return first, int(second[at]), int(third[at])
    return None


def best_fit(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """The longest available lengths that fit into ``gap``, one after the other."""
    left, out = free.copy(), []
    while len(fits := np.flatnonzero(left[: gap + 1])):
        out.append(int(fits[-1]))
        left[out[-1]] -= 1
        gap -= out[-1]
    return tuple(out)


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How often to build which sequence: (times, lengths). ``counts[n]`` pieces have ``n`` tokens.

    Exact combinations are taken for all lengths before the rest is packed
    best-fit. Each combination is repeated until one of its lengths runs out,
    so the plan has a few entries per length however many pieces there are.
    """
    free, size, plan = counts.astype(np.int64).copy(), len(counts) - 1, []
    if free[size]:
        plan.append((int(free[size]), (size,)))
        free[size] = 0
    for exact in (True, False):
        for length in range(size - 1, 0, -1):
            while free[length]:
                free[length] -= 1
                partners = complement(free, size - length) if exact else best_fit(free, size - length)
                free[length] += 1
                if partners is None:
                    break
                lengths = (length, *partners)
                used = np.bincount(lengths, minlength=size + 1)
                times = int((free[used > 0] // used[used > 0]).min())
                free -= times * used
                plan.append((times, lengths))
    return plan


def pack(tokens: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their places: sequence_id and offset are added, part and rank dropped.

    Sequences are filled from offset 0 without gaps. Only the number of
    pieces of each length is sent to the driver.
    """
    tokens = stage(tokens, "pieces")
    per_part = stage(tokens.groupBy("length", "part").count(), "piece-counts")
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    slots, taken, sequence = [], np.zeros(max_tokens + 1, np.int64), 0
    for times, lengths in plan_sequences(counts):
        offset = 0
        for length in lengths:
            slots.append((length, int(taken[length]), int(taken[length]) + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    # One row per length, so the broadcast below is bounded.
    by_length: dict[int, list] = {}
    for length, *slot in slots:
        by_length.setdefault(length, []).append(tuple(slot))
    plan = tokens.sparkSession.createDataFrame(
        list(by_length.items()), "length bigint, slots array<struct<first: bigint, until: bigint, sequence: bigint, offset: bigint>>"
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = stage(per_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "piece-counts")
    placed = (
        tokens.join(base, ["length", "part"]).join(F.broadcast(plan), "length")
        .withColumn("rank", F.col("rank") + F.col("before"))
        .withColumn("slot", F.expr("filter(slots, s -> s.first <= rank and rank < s.until)[0]"))
        .withColumns({"sequence_id": F.expr("slot.sequence + rank - slot.first"), "offset": F.col("slot.offset")})
    )
    return placed.select(*(c for c in tokens.columns if c not in ("part", "rank")), "sequence_id", "offset")
