"""A hidden Markov language model trained by Baum-Welch.

Every iteration, each task computes the expected counts of its own documents
and Spark adds them up; the driver only turns sums into probabilities. The
states emit symbols: the most frequent words are symbols of their own, and
rarer words share one by their ending, within which a word has its smoothed
share of the training counts. So every word of any document has a
probability, and the scaled forward recursion gives the exact likelihood of
the whole text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysense.llm.common import Index, map_batches, stage, utf8

STATES = 8
ITERATIONS = 6
OWN_SYMBOLS = 8192
ENDINGS = 1024
SENT_WORDS = 1 << 17
"""Words whose counts every task gets; the counts of rarer ones are joined."""
SEGMENT = 1024
"""Training sequences are cut to this length; scoring never cuts."""
BATCH_TOKENS = 1 << 18
FLUSH = 200_000
END = b""
SEED = 7


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """What every task needs to know about the training counts.

    ``words`` numbers the frequent words, most frequent first; the first
    ``OWN_SYMBOLS`` of them are symbols. ``class_sizes`` has the smoothed size
    of each ending's class of other words.
    """

    words: dict[bytes, int]
    counts: np.ndarray
    class_sizes: np.ndarray
    tokens: int
    distinct: int

    def symbol_of(self, word: bytes, number: int) -> int:
        return number if number < OWN_SYMBOLS else OWN_SYMBOLS + ending(word)


def count_tokens(rows: DataFrame, text_col: str) -> DataFrame:
    """(word, n) over all ``rows``, lower-cased in A-Z; the end of a text is the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(text.lower().split())
                if len(counts) > FLUSH:
                    yield {"word": list(counts), "n": list(counts.values())}
                    counts.clear()
            counts[END] += len(batch)
        yield {"word": list(counts), "n": list(counts.values())}

    return stage(map_batches(rows.select(utf8(text_col)), run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "token-counts")


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and the counts of the words that are too rare for it.

    Frequent words are cut at a count found from a histogram with eight steps
    per doubling, so at most ``SENT_WORDS`` rows reach the driver.
    """
    step = F.floor(F.log2("n") * 8)
    seen, least = 0, 1 << 30
    for at, words in sorted(counts.groupBy(step).count().collect(), reverse=True):
        seen += words
        if seen > SENT_WORDS:
            break
        least = at
    often = (step >= least) | (F.length("word") == 0)
    index, n = {END: 0}, [0]
    for word, count in sorted(counts.where(often).collect(), key=lambda r: (-r.n, r.word)):
        if word == END:
            n[0] = count
        else:
            index[bytes(word)] = len(n)
            n.append(count)
    sizes, tokens, distinct = np.ones(ENDINGS), 0, 0
    by_ending = F.crc32(F.substring("word", -3, 3)) % ENDINGS
    for at, own_tokens, own_words in counts.groupBy(by_ending).agg(F.sum("n"), F.count("*")).collect():
        sizes[at] += own_tokens + own_words
        tokens, distinct = tokens + own_tokens, distinct + own_words
    for word, number in index.items():
        if number < OWN_SYMBOLS and n[number]:
            sizes[ending(word)] -= n[number] + 1
    return Vocabulary(index, np.array(n, np.float64), sizes, tokens, distinct), counts.where(~often)


ENCODED = (
    "doc_id bigint, held_out boolean, line bigint, n_tokens bigint, n_known bigint, own_log double, shared_log double, class_log double, "
    "symbols array<smallint>, rare_words array<binary>, rare_counts array<bigint>"
)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with the logs of its frequent words' counts and its rarer words apart.

    ``docs`` has doc_id, held_out, line (a number per row) and text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known = shared.value
        frequent = len(known.words)
        logs, class_logs = np.log10(known.counts + 1), np.log10(known.class_sizes)
        first_symbols = np.array([known.symbol_of(w, i) for w, i in known.words.items()], np.int16)
        index, symbols, spelled = Index(known.words), first_symbols, []
        for batch in batches:
            if len(index) > frequent + FLUSH:
                index, symbols, spelled = Index(known.words), first_symbols, []
            rows = []
            for text in batch.column(3).to_pylist():
                words = text.lower().split()
                words.append(END)
                rows.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            new = list(islice(index, len(symbols), None))
            symbols = np.concatenate([symbols, np.array([OWN_SYMBOLS + ending(w) for w in new], np.int16)])
            spelled += new
            out = {f.split()[0]: [] for f in ENCODED.split(", ")}
            for row in rows:
                own, often = row[row < min(OWN_SYMBOLS, frequent)], row[row < frequent]
                row_symbols = symbols[row]
                rare, n = np.unique(row[row >= frequent], return_counts=True)
                own_log = logs[own].sum()
                out["n_tokens"].append(len(row))
                out["n_known"].append(int((known.counts[often] > 0).sum()))
                out["own_log"].append(own_log)
                out["shared_log"].append(logs[often].sum() - own_log)
                out["class_log"].append(class_logs[row_symbols[row_symbols >= OWN_SYMBOLS] - OWN_SYMBOLS].sum())
                out["symbols"].append(row_symbols)
                out["rare_words"].append([spelled[r - frequent] for r in rare.tolist()])
                out["rare_counts"].append(n)
            yield out | {c: batch.column(i) for i, c in enumerate(("doc_id", "held_out", "line"))}

    return stage(map_batches(docs, run, ENCODED), "encoded-documents")


@dataclass
class HiddenMarkov:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    """Probability of each symbol (row) in each state (column)."""

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> HiddenMarkov:
        start, moves, emits = start + 0.1, moves + 0.1, emits + 0.01
        return cls(*(x.astype(np.float32) for x in (start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))))


def initial_model(vocabulary: Vocabulary) -> HiddenMarkov:
    """States that tend to last and differ at random from the overall symbol frequencies."""
    sizes = np.zeros(OWN_SYMBOLS + ENDINGS)
    own = vocabulary.counts[:OWN_SYMBOLS]
    sizes[: len(own)] = own
    sizes[OWN_SYMBOLS:] = vocabulary.class_sizes
    noise = np.exp(np.random.default_rng(SEED).normal(size=(len(sizes), STATES)))
    return HiddenMarkov.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 9 * STATES * np.eye(STATES), sizes[:, None] * noise)


def side_by_side(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences longest first, and how many of them are still running at each step."""
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), side="right")
    return order, starts[order], running


def log_likelihood(model: HiddenMarkov, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence by the forward recursion, rescaled at every step."""
    order, starts, running = side_by_side(np.cumsum(lengths) - lengths, lengths)
    total, state = np.zeros(len(lengths)), None
    for step, n in enumerate(running):
        state = (model.start if step == 0 else state[:n] @ model.moves) * model.emits[symbols[starts[:n] + step]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def expected_counts(model: HiddenMarkov, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the sequences, by the forward-backward recursion."""
    # Long sequences are trained on in segments.
    parts = -(-lengths // SEGMENT)
    begins = np.repeat(np.cumsum(lengths) - lengths, parts)
    inside = (np.arange(len(begins)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
    _, starts, running = side_by_side(begins + inside, np.minimum(np.repeat(lengths, parts) - inside, SEGMENT))
    at = np.concatenate([[0], np.cumsum(running)])
    seen = symbols[np.concatenate([starts[:n] + step for step, n in enumerate(running)])]
    emitted = model.emits[seen]
    forward, scale = np.empty_like(emitted), np.empty((len(seen), 1), np.float32)
    for step, n in enumerate(running):
        now = slice(at[step], at[step + 1])
        before = model.start if step == 0 else forward[at[step - 1] : at[step - 1] + n] @ model.moves
        state = before * emitted[now]
        scale[now] = state.sum(axis=1, keepdims=True)
        forward[now] = state / scale[now]
    moves = np.zeros_like(model.moves, dtype=np.float64)
    ahead = np.zeros((0, STATES), np.float32)
    for step in range(len(running) - 1, -1, -1):
        now = slice(at[step], at[step + 1])
        backward = np.ones((running[step], STATES), np.float32)
        if len(ahead):
            backward[: len(ahead)] = ahead @ model.moves.T
            moves += forward[now][: len(ahead)].T @ ahead
        ahead = emitted[now] * backward / scale[now]
        forward[now] *= backward
    emits = np.stack([np.bincount(seen, forward[:, k], len(model.emits)) for k in range(STATES)], axis=1)
    return forward[: at[1]].sum(axis=0), moves * model.moves, emits


def sequences(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of each batch in groups of about ``BATCH_TOKENS`` symbols: the rows, their symbols and lengths."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False))
        values, first = batch.column(column).flatten().to_numpy(zero_copy_only=False), 0
        while first < len(batch):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BATCH_TOKENS, side="right")))
            yield batch.slice(first, last - first), values[done : ends[last - 1]].astype(np.int64), np.diff(ends[first:last], prepend=done)
            first = last


def train(encoded: DataFrame, vocabulary: Vocabulary, iterations: int = ITERATIONS) -> HiddenMarkov:
    """Baum-Welch over all sequences. What reaches the driver has a fixed size: the model's own."""
    model, n_symbols = initial_model(vocabulary), OWN_SYMBOLS + ENDINGS
    columns = [f"state_{k}" for k in range(STATES)]
    schema = "slot int, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(iterations):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[dict]:
            # Emissions, then moves, then starts, one row each.
            sums = np.zeros((n_symbols + STATES + 1, STATES))
            for _, symbols, lengths in sequences(batches, 0):
                start, moves, emits = expected_counts(shared.value, symbols, lengths)
                sums += np.concatenate([emits, moves, start[None]])
            slots = np.flatnonzero(sums.any(axis=1))
            yield {"slot": slots} | {c: sums[slots, k] for k, c in enumerate(columns)}

        sums = np.zeros((n_symbols + STATES + 1, STATES))
        for slot, *values in map_batches(encoded.select("symbols"), run, schema).groupBy("slot").agg(*(F.sum(c) for c in columns)).collect():
            sums[slot] = values
        model = HiddenMarkov.from_counts(sums[-1], sums[n_symbols:-1], sums[:n_symbols])
    return model


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", iterations: int = ITERATIONS) -> DataFrame:
    """log10 probability of every whole text, learning only from rows that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. ``base_score`` is the add-one unigram model's, ``score`` the hidden
    Markov model's. A text's end is a token, so null and empty texts have one
    token. Repeated rows are learnt from and scored as often as they occur.
    Without training rows, all words are unknown alike.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), held_out.alias("held_out"), F.monotonically_increasing_id().alias("line"), utf8(text_col).alias("text"))
    counts = count_tokens(rows.where("not held_out"), "text")
    vocabulary, rare = build_vocabulary(counts)
    encoded = encode(rows, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded.where("not held_out"), vocabulary, iterations))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows, symbols, lengths in sequences(batches, 1):
            yield {"line": rows.column(0), "path_log": log_likelihood(shared.value, symbols, lengths)}

    paths = map_batches(encoded.select("line", "symbols"), run, "line bigint, path_log double")
    words = encoded.select("line", F.explode(F.arrays_zip("rare_words", "rare_counts")).alias("w")).select("line", F.col("w.rare_words").alias("word"), F.col("w.rare_counts").alias("k"))
    known = F.coalesce("n", F.lit(0))
    rest = words.join(rare, "word", "left").groupBy("line").agg(
        F.sum(F.col("k") * F.log10(known + 1)).alias("rare_log"), F.sum(F.when(known > 0, F.col("k")).otherwise(0)).alias("rare_known")
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0)) + F.col("shared_log")
    return (
        encoded.drop("symbols", "rare_words", "rare_counts").join(paths, "line").join(rest, "line", "left")
        .select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (F.col("own_log") + rare_log - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)).alias("base_score"),
            (F.col("path_log") + rare_log - F.col("class_log")).alias("score"),
        )
    )
