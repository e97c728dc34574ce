"""Lines that many documents share, removed from all of them but one.

Two Bloom filters, one of hashes seen once and one of hashes seen again, tell
which lines may repeat. Only those are shuffled, to confirm the repeat
exactly and to choose the document that keeps the line. The filters are as
large as the number of lines asks for and split by range, so that a task
merges one range at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staysense.llm.common import map_batches, stage, utf8

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BITS_PER_KEY = 16
RANGE_BITS = 1 << 24
SENT_BITS = 1 << 28
"""Most bits of the filter that every task gets (32 MB). More repeated lines than it can hold apart make more lines suspects, never a wrong result."""
MARKED_BITS = 1 << 26
"""Most bits that mark documents with lost lines (a million rows of 64). Beyond what they hold apart, other texts are shuffled too."""
PROBES = 2
FLUSH = 1 << 20


def keys_of(text: bytes, min_chars: int) -> list[bytes | None]:
    """A key per line: the line stripped of white space and lower-cased in A-Z, None if it is too short."""
    keys = [line.strip() for line in text.lower().split(b"\n")]
    return [k if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars) else None for k in keys]


def filter_bits(keys: int, most: int | None = None) -> int:
    """Size of a filter for so many keys: a power of two, so that a filter can be folded to any smaller size."""
    bits = 1 << max(10, (BITS_PER_KEY * keys).bit_length())
    return min(bits, most) if most else bits


def positions(keys: list[bytes], bits: int) -> np.ndarray:
    """Filter positions, one row of ``PROBES`` per key."""
    h = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
    other = h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)
    return (np.stack([h, other], axis=1) & np.uint64(bits - 1)).astype(np.int64)


def has(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (words[at >> 6] >> (at & 63) & 1).astype(bool).all(axis=1)


def folded(positions: DataFrame, bits: int) -> DataFrame:
    """Filter positions as 64-bit words of a filter of ``bits`` bits: (word, flags), words without a bit left out."""
    at = positions.select(F.col("at").bitwiseAND(bits - 1).alias("at"))
    return at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("flags"))


def seen_again(rows: DataFrame, min_chars: int, bits: int) -> DataFrame:
    """Positions (at) of the filter of lines seen again.

    Tasks send the positions that their lines set, by range of the filter. A
    range's parts are merged one after the other: a position that two parts
    have, or one part has twice, counts as seen again.
    """
    range_bits = min(RANGE_BITS, bits >> 8)

    def parts(at: list[np.ndarray]) -> dict:
        seen, times = np.unique(np.concatenate(at), return_counts=True)
        inside, cuts = (seen % range_bits).astype(np.uint32), np.flatnonzero(np.diff(seen // range_bits)) + 1
        own = list(zip([0, *cuts], [*cuts, len(seen)], strict=True))
        return {
            "part": seen[[a for a, _ in own]] // range_bits,
            "once": [inside[a:b].tobytes() for a, b in own],
            "again": [inside[a:b][times[a:b] > 1].tobytes() for a, b in own],
        }

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        at, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                keys = [k for k in set(keys_of(text, min_chars)) if k]
                if keys:
                    at.append(positions(keys, bits).ravel())
                    size += len(keys)
                if size >= FLUSH:
                    yield parts(at)
                    at, size = [], 0
        if at:
            yield parts(at)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        now, once, again = None, np.zeros(range_bits, bool), np.zeros(range_bits, bool)
        for batch in batches:
            for part, first, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != now:
                    if now is not None:
                        yield {"at": now * range_bits + np.flatnonzero(again)}
                    now, once[:], again[:] = part, False, False
                first = np.frombuffer(first, np.uint32)
                again[first] |= once[first]
                once[first] = True
                again[np.frombuffer(more, np.uint32)] = True
        if now is not None:
            yield {"at": now * range_bits + np.flatnonzero(again)}

    sent = map_batches(rows, fill, "part bigint, once binary, again binary")
    return map_batches(sent.repartition("part").sortWithinPartitions("part"), merge, "at bigint")


def suspects(rows: DataFrame, text_col: str, min_chars: int, most_bits: int) -> np.ndarray:
    """The filter of lines seen again, as 64-bit words, folded to the size that its own lines need."""
    text = F.col(text_col).cast("string")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = rows.agg(F.count("*") + F.coalesce(F.sum(breaks), F.lit(0))).first()[0]
    again = stage(seen_again(rows.select(utf8(text_col)), min_chars, filter_bits(lines)), "lines-seen-again")
    bits = filter_bits(again.count() // PROBES, most_bits)
    words, found = np.zeros(bits >> 6, np.int64), folded(again, bits).toArrow()
    words[found["word"].to_numpy()] = found["flags"].to_numpy()
    return words


def digest(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()[:16]


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, sent_bits: int = SENT_BITS
) -> DataFrame:
    """The shared lines each document loses: (doc_id, lines), ``lines`` being digests of line keys.

    A key of at least ``min_chars`` code points found in ``min_documents``
    documents is lost by all but the largest doc_id that has it. Documents
    that lose nothing have no row. Rows that repeat an id count as one
    document, and rows with a null id are left as they are.
    """
    rows = docs.where(F.col(id_col).isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(suspects(rows, text_col, min_chars, sent_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        again = shared.value
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = [k for k in set(keys_of(text, min_chars)) if k]
                ids += [doc_id] * len(own)
                keys += own
            at = positions(keys, len(again) << 6)
            hit = np.flatnonzero(has(again, at))
            yield {"doc_id": [ids[i] for i in hit], "line": [digest(keys[i]) for i in hit]}

    found = stage(map_batches(rows.select(F.col(id_col).cast("bigint"), utf8(text_col)), run, "doc_id bigint, line binary"), "suspected-lines")
    last = found.distinct().groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_documents)
    lost = found.join(stage(last, "repeated-lines"), "line").where("doc_id < last")
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remaining(text: Column, lines: Column, min_chars: int = MIN_CHARS) -> Column:
    """A text without the lines whose digests are listed: struct<text, n_lines, n_dropped, text_sha256>."""

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint, text_sha256: string>")
    def run(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = {"text": [], "n_lines": [], "n_dropped": [], "text_sha256": []}
        for text, lost in zip(texts.to_pylist(), lines.to_pylist()):
            n, dropped = text.count(b"\n") + 1, 0
            if lost:
                kept = [line for line, key in zip(text.split(b"\n"), keys_of(text, min_chars)) if not (key and digest(key) in lost)]
                dropped, text = n - len(kept), b"\n".join(kept)
            for column, value in zip(out.values(), (text.decode(), n, dropped, hashlib.sha256(text).hexdigest()), strict=True):
                column.append(value)
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, type=t) for c, t in zip(out.values(), types)], names=list(out))

    return run(text, lines)


def parted(rows: DataFrame, lost: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose doc_id is surely not in ``lost``, which need not be shuffled to meet it, and all others."""
    bits = filter_bits(lost.count(), MARKED_BITS)
    at = F.xxhash64("doc_id").bitwiseAND(bits - 1)
    marks = F.broadcast(folded(lost.select(at.alias("at")), bits))
    marked = rows.withColumn("word", F.shiftright(at, 6)).join(marks, "word", "left")
    # A null id hashes to a position too, and finds no lost lines in the join.
    hit = F.coalesce(F.col("flags").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), at.bitwiseAND(63).cast("int"))) != 0, F.lit(False))
    return marked.where(~hit).select(*rows.columns), marked.where(hit).select(*rows.columns)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """Every row as ``row``, with its ``remaining`` text and counts.

    Remaining lines keep their order and are joined by a line break. Null and
    empty texts are one empty line, which stays.
    """
    lost = stage(repeated_lines(docs, id_col, text_col, **settings), "lost-lines")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("doc_id"))
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit("")).cast("binary")
    whole, cut = parted(rows, lost)
    found = whole.withColumn("lines", F.lit(None).cast("array<binary>")).unionByName(cut.join(lost, "doc_id", "left"))
    return found.select("row", remaining(text, F.col("lines"), settings.get("min_chars", MIN_CHARS)).alias("remaining"))
