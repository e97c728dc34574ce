"""Vectors compressed to one byte per part by learnt codebooks, in whole numbers.

Every vector is cut into parts, and each part is replaced by the nearest entry
of its position's codebook. Most parts keep their entry from round to round.
So each part remembers how far its second-nearest entry was when it was last
compared with the whole codebook, and in which round. The codebooks of all
rounds are kept; an entry can have come nearer by no more than the distance
between its place then and now, however far it wandered in between. Only parts
for which this leaves a doubt are compared with every entry again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.llm.common import map_batches, stage

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
REFRESH_ROUNDS = 3
"""Rounds after which the parts' bounds are measured and written anew."""
LARGEST = 1 << 15
"""Components must be smaller than this, so that sums of squares stay exact."""
ROUNDING = 1e-6
"""Relative allowance for the rounding of square roots and of bounds kept as floats."""


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first one of equals), its squared distance, and that of the next one."""
    distances = np.stack([((parts - e) ** 2).sum(axis=1) for e in entries], axis=1)
    code = distances.argmin(axis=1)
    rows = np.arange(len(parts))
    least = distances[rows, code]
    distances[rows, code] = np.iinfo(np.int64).max
    return code, least, distances.min(axis=1)


def displacement(history: np.ndarray) -> np.ndarray:
    """How far the other entries lie at most from where they were: [round, part, entry] up to the last round."""
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=3).astype(float))
    other = np.where(np.eye(moved.shape[2], dtype=bool), 0, moved[:, :, None, :])
    return other.max(axis=3) * (1 + ROUNDING)


def assign(parts: np.ndarray, history: np.ndarray, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Squared distances to the nearest entries of the last codebooks, and how many parts were compared with all entries.

    Brings ``code``, ``bound`` and ``stamp`` ([row, part]) up to date in place.
    """
    latest, moved, errors, compared = history[-1], displacement(history), np.zeros(code.shape, np.int64), 0
    for p in range(parts.shape[1]):
        errors[:, p] = ((parts[:, p] - latest[p][code[:, p]]) ** 2).sum(axis=1)
        surely = np.sqrt(errors[:, p].astype(float)) * (1 + ROUNDING) < bound[:, p] - moved[stamp[:, p], p, code[:, p]]
        doubtful = np.flatnonzero(~surely)
        compared += len(doubtful)
        code[doubtful, p], errors[doubtful, p], second = nearest(parts[doubtful, p], latest[p])
        bound[doubtful, p] = np.sqrt(second.astype(float)) * (1 - ROUNDING)
        stamp[doubtful, p] = len(history) - 1
    return errors, compared


def arrays(batch: pa.RecordBatch, parts: int, width: int) -> tuple[np.ndarray, ...]:
    """The vectors of a batch as [row, part, component], and their state as [row, part]."""
    if (batch.column("vector").value_lengths().to_numpy() != parts * width).any():
        raise ValueError("all vectors need the same length")
    flat = [batch.column(c).flatten().to_numpy() for c in ("vector", "code", "bound", "stamp")]
    return flat[0].astype(np.int64).reshape(len(batch), parts, width), *(f.reshape(len(batch), parts).copy() for f in flat[1:])


def lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, width, dtype=np.int32), values.ravel())


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> DataFrame:
    """Rows with a complete, finite vector, its components scaled to whole numbers, and bounds that settle nothing yet."""
    vector = F.col(vector_col).cast("array<double>")
    kept = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector")).where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size("vector") > 0)
    )
    fits = F.forall("vector", lambda x: F.abs(x) < LARGEST) & (F.size("vector") % parts == 0)
    scaled = F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))
    refused = F.raise_error(F.lit(f"vectors need components below {LARGEST} and a length divisible by {parts}")).cast("array<int>")
    state = (F.array_repeat(F.lit(0).cast(t), parts).alias(n) for n, t in (("code", "tinyint"), ("bound", "float"), ("stamp", "tinyint")))
    return kept.select("vec_id", "label", F.when(fits, scaled).otherwise(refused).alias("vector"), *state)


def train(vectors: DataFrame, parts: int, entries: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """The vectors with their latest bounds, and the codebooks of all rounds: [round, part, entry, component].

    A round is one pass over the vectors that adds up each entry's parts
    within the tasks; the driver sees one row per component of the codebooks.
    """
    first = [r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    history = np.array([np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)])

    def with_state(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vector, *state = arrays(batch, parts, history.shape[3])
            assign(vector, history, *state)
            yield {c: batch.column(c) for c in ("vec_id", "label", "vector")} | dict(zip(("code", "bound", "stamp"), map(lists, state)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals, counts = np.zeros(history.shape[1:], np.int64), np.zeros(history.shape[1:], np.int64)
        for batch in batches:
            vector, code, *bounds = arrays(batch, parts, history.shape[3])
            assign(vector, history, code, *bounds)
            for p in range(parts):
                np.add.at(totals[p], code[:, p], vector[:, p])
                counts[p] += np.bincount(code[:, p], minlength=history.shape[2])[:, None]
        yield {"at": np.arange(totals.size), "total": totals.ravel(), "n": counts.ravel()}

    schema = "vec_id bigint, label {}, vector array<int>, code array<tinyint>, bound array<float>, stamp array<tinyint>"
    for number in range(rounds):
        if number % REFRESH_ROUNDS == 0:
            vectors = stage(map_batches(vectors, with_state, schema.format(vectors.schema["label"].dataType.simpleString())), "vector-bounds")
        found = map_batches(vectors, sums, "at int, total bigint, n bigint").groupBy("at").agg(F.sum("total").cast("bigint"), F.sum("n")).collect()
        total, n = np.array(sorted(map(tuple, found)), np.int64)[:, 1:].T.reshape(2, *history.shape[1:])
        history = np.concatenate([history, np.where(n > 0, total // np.maximum(n, 1), history[-1])[None]])
    return vectors, history


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) per vector, and the codebooks: [part, entry, component].

    ``code`` names an entry per part; ``error`` is the squared distance between
    the vector and the entries. Codebooks start from the vectors with the
    smallest ids (fewer entries if there are fewer vectors), and an entry
    without parts stays where it is. Rows whose vector is null, empty or has a
    null or non-finite component are left out; repeated rows count each time.
    Vectors of different lengths, or too large to add up exactly, are an
    error. Without any vector, the result and the codebooks are empty.
    """
    kept = whole_vectors(vectors, id_col, vector_col, label_col, parts)
    label = kept.schema["label"].dataType.simpleString()
    schema = f"vec_id bigint, label {label}, code array<tinyint>, error bigint"
    if kept.isEmpty():
        return kept.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    kept, history = train(kept, parts, entries, rounds)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vector, code, *bounds = arrays(batch, parts, history.shape[3])
            errors, _ = assign(vector, history, code, *bounds)
            yield {"vec_id": batch.column("vec_id"), "label": batch.column("label"), "code": lists(code), "error": errors.sum(axis=1)}

    return stage(map_batches(kept, codes, schema), "vector-codes"), history[-1]
