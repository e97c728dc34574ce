"""Language identification by words, with character n-grams for unseen words.

A word seen in training counts by its log frequency in each language. Any
other word is cut into character n-grams, the longest first, until a length
has n-grams the model knows. Tasks hold the words most frequent within some
language; the other learnt words are joined.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staysense.llm.common import map_batches, stage

MODEL_WORDS = 200_000
"""Words a task holds, to bound its memory. Results do not depend on it: the other learnt words are joined."""
LEAST_GRAM_SHARE = 2e-6
"""N-grams rarer than this in every language say little about a word. Being a share, it keeps the common
n-grams of every language at any corpus size, and bounds their number by that of the languages."""
GRAM_LENGTHS = (5, 4, 3, 2, 1)
UNKNOWN = "und"
FLUSH = 100_000
SLICE = 500
"""Texts a task works on at a time, to bound the words it holds."""
TELLING_LENGTH = 3
"""An unseen word is recognised by a known n-gram at least this long; shorter ones occur in any text of a script."""
KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)
"""Odd multiplier of the n-gram keys; among a million n-grams, two share a key with a chance below one in ten million."""
WORD = re.compile(r"[^\W\d_]+")


def tokens_of(text: str) -> list[str]:
    """Pieces of a text, most of them single words; no word crosses two of them."""
    return text.lower().replace(".", " ").replace(",", " ").split()


def word_keys(words: list[str]) -> np.ndarray:
    """64-bit hashes under which words outside the tasks' model are joined."""
    return np.fromiter((xxh3_64_intdigest(word.encode()) for word in words), np.uint64, len(words)).view(np.int64)


def grams_of(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of the words' n-grams, word after word, and how many each word has.

    N-grams longer than single characters see where a word begins and ends.
    """
    framed = [f"<{word}>" for word in words] if n > 1 else words
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    sizes = np.maximum(lengths - n + 1, 0)
    letters = np.frombuffer("".join(framed).encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Where each n-gram begins: those that would run over a word's end are left out.
    begins = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    keys = np.full(len(begins), n, np.uint64)
    for i in range(n):
        keys = keys * KEY_FACTOR + letters[begins + i]
    return keys.view(np.int64), sizes


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of rows; an empty group has sum 0."""
    out = np.zeros((len(sizes), values.shape[1]))
    some = sizes > 0
    if some.any():
        out[some] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[some], axis=0)
    return out


@dataclass
class Model:
    """Log frequency per language of the most frequent words and n-grams.

    ``rest`` has the other learnt words: their key, and gains, by which their log
    frequencies, and a last 1 for being recognised, differ from what their
    n-grams give. It is None without any.
    """

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: np.ndarray
    gram_logs: np.ndarray
    rest: DataFrame | None = None

    def unseen(self, words: list[str]) -> np.ndarray:
        """Mean log frequency of each word's longest known n-grams; 0 in every language if it has none."""
        return self.by_grams(words)[:, :-1]

    def by_grams(self, words: list[str]) -> np.ndarray:
        """The values of ``unseen``, and in a last column whether the word is recognised."""
        means = np.zeros((len(words), len(self.languages) + 1))
        left = np.arange(len(words) if len(self.grams) else 0)
        for n in GRAM_LENGTHS:
            keys, sizes = grams_of([words[i] for i in left], n)
            at = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
            known = self.grams[at] == keys
            found = np.bincount(np.repeat(np.arange(len(left)), sizes)[known], minlength=len(left))
            some = found > 0
            means[left[some], :-1] = sums(self.gram_logs[at[known]], found)[some] / found[some, None]
            means[left[some], -1] = n >= TELLING_LENGTH
            left = left[~some]
        return means

    def score(self, tokens: list[str]) -> np.ndarray:
        """Per token, the summed log frequency of its words in each language, how many are recognised, and their number."""
        words = [WORD.findall(token) for token in tokens]
        flat = list(chain.from_iterable(words))
        at = np.fromiter((self.words.get(word, -1) for word in flat), np.int64, len(flat))
        logs = np.ones((len(flat), len(self.languages) + 2))
        logs[at >= 0, :-2] = self.word_logs[at[at >= 0]]
        new = np.flatnonzero(at < 0)
        logs[new, :-1] = self.by_grams([flat[i] for i in new])
        return sums(logs, np.fromiter(map(len, words), np.int64, len(words)))


def largest_shares(counts: DataFrame) -> DataFrame:
    """Each item's share of the language in which it is largest, so that a small language counts like a large one."""
    sizes = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("size")))
    return counts.join(sizes, "language").groupBy("item").agg(F.max(F.col("n") / F.col("size")).alias("share"))


def frequent_enough(counts: DataFrame, least: float) -> tuple[DataFrame, int]:
    """Rows (language, item, n) of the items with a share of at least ``least`` in some language, and how many items there are in all."""
    shares = largest_shares(counts)
    return counts.join(shares.where(F.col("share") >= least).select("item"), "item").select("language", "item", "n"), shares.count()


def most_frequent(counts: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Rows (language, item, n) of at most ``limit`` items, and how many items there are.

    Items go by their ``largest_shares``. They are cut at a share, found from
    a histogram with eight steps per doubling, so nothing has to be sorted and
    only the chosen rows travel.
    """
    shares = largest_shares(counts).select("item", F.floor(F.log2("share") * 8).alias("step"))
    steps = sorted(shares.groupBy("step").count().collect(), reverse=True)
    seen, least = 0, None
    for step, items in steps:
        seen += items
        if seen > limit:
            break
        least = step
    return counts.join(shares.where(F.col("step") >= F.lit(least)), "item").select("language", "item", "n"), sum(items for _, items in steps)


def log_frequencies(counts: np.ndarray, sizes: np.ndarray, distinct: int) -> np.ndarray:
    return np.log((counts + 0.5) / (sizes + 0.5 * (distinct + 1)))


def log_table(rows: pa.Table, sizes: np.ndarray, languages: list[str], distinct: int) -> tuple[dict, np.ndarray]:
    """Items numbered, and their smoothed log frequencies by language."""
    index: dict = {}
    found = [(index.setdefault(item, len(index)), languages.index(language), n) for language, item, n in zip(*(c.to_pylist() for c in rows.columns), strict=True)]
    counts = np.zeros((len(index), len(languages)))
    for item, language, n in found:
        counts[item, language] = n
    return index, log_frequencies(counts, sizes, distinct)


def train(rows: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the words of all labelled ``rows`` and the n-grams of those words.

    Tasks get up to ``MODEL_WORDS`` words and every n-gram with a share of
    ``LEAST_GRAM_SHARE``; the other words stay in a table. Rows without a text or a language teach nothing.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[language].update(tokens_of(text))
                if sum(map(len, counts.values())) > FLUSH:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: dict[str, Counter]) -> dict:
        """Word counts from token counts, so that each distinct token is cut into words once."""
        found = [(language, word, n) for language, own in counts.items() for token, n in own.items() for word in WORD.findall(token)]
        return dict(zip(("language", "item", "n"), zip(*found))) if found else {"language": [], "item": [], "n": []}

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for batch in batches:
            for language, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words[language].append((word, n))
            if sum(map(len, words.values())) > FLUSH:
                yield from gram_tables(words)
                words.clear()
        yield from gram_tables(words)

    def gram_tables(words: dict[str, list[tuple[str, int]]]) -> Iterator[dict]:
        for language, own in words.items():
            items, n = zip(*own)
            for length in GRAM_LENGTHS:
                keys, sizes = grams_of(items, length)
                distinct, at = np.unique(keys, return_inverse=True)
                totals = np.bincount(at, np.repeat(np.array(n, np.float64), sizes), len(distinct)).astype(np.int64)
                yield {"language": [language] * len(distinct), "item": pa.array(distinct), "n": pa.array(totals)}

    labelled = rows.select(F.col(lang_col).cast("string"), F.col(text_col).cast("string")).toDF("language", "text").dropna()

    def summed(counts: DataFrame) -> DataFrame:
        return stage(counts.groupBy("language", "item").agg(F.sum("n").alias("n")), "language-counts")

    words = summed(map_batches(labelled, count_words, "language string, item string, n bigint"))
    grams = summed(map_batches(words, count_grams, "language string, item bigint, n bigint"))
    totals = {table: dict(counts.groupBy("language").agg(F.sum("n")).collect()) for table, counts in (("words", words), ("grams", grams))}
    languages = sorted(totals["words"])
    word_sizes, gram_sizes = (np.array([totals[table].get(x, 0) for x in languages]) for table in ("words", "grams"))
    chosen, distinct = frequent_enough(grams, LEAST_GRAM_SHARE)
    index, gram_logs = log_table(chosen.toArrow(), gram_sizes, languages, distinct)
    keys = np.fromiter(index, np.int64, len(index))
    order = keys.argsort()
    chosen, distinct = most_frequent(words, MODEL_WORDS)
    chosen = stage(chosen, "language-words")
    model = Model(languages, *log_table(chosen.toArrow(), word_sizes, languages, distinct), keys[order], gram_logs[order])
    if len(model.words) == distinct:
        return model

    shared = rows.sparkSession.sparkContext.broadcast(model)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            counts = np.array(batch.column(1).to_pylist(), np.float64).reshape(len(items), len(languages))
            learnt = np.column_stack([log_frequencies(counts, word_sizes, distinct), np.ones(len(items))])
            yield {"key": pa.array(word_keys(items)), "gains": list(learnt - shared.value.by_grams(items))}

    by_language = F.array(*(F.sum(F.when(F.col("language") == x, F.col("n")).otherwise(0)) for x in languages))
    rest = words.join(chosen.select("item").distinct(), "item", "left_anti").groupBy("item").agg(by_language.alias("counts"))
    return replace(model, rest=stage(map_batches(rest, gains, "key bigint, gains array<double>"), "language-words"))


def text_scores(rows: DataFrame, model: Model, text_col: str, keep: tuple[str | Column, ...], enough: float | None = None) -> DataFrame:
    """What the tasks' part of the model says of each text: (row, line, scores).

    ``scores`` has the summed log frequencies and recognised words (``logs``),
    the number of words ``n``, and in ``others`` the key and count of every
    word the tasks do not hold. It is null for texts without a letter. Texts
    of which a share ``enough`` is recognised already list no others.
    """
    shared = rows.sparkSession.sparkContext.broadcast(replace(model, rest=None))
    joins = model.rest is not None
    other = pa.struct([("key", pa.int64()), ("times", pa.int64())])
    kind = pa.struct([("logs", pa.list_(pa.float64())), ("n", pa.float64()), ("others", pa.list_(other))])

    @F.arrow_udf("struct<logs: array<double>, n: double, others: array<struct<key: bigint, times: bigint>>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            yield pa.chunked_array([scored(model, batch.slice(i, SLICE).to_pylist()) for i in range(0, len(batch), SLICE)], type=kind).combine_chunks()

    def scored(model: Model, texts: list[str | None]) -> pa.Array:
        tokens = [tokens_of(text or "") for text in texts]
        distinct = list(set().union(*tokens))
        index = dict(zip(distinct, count()))
        at = np.fromiter((model.words.get(token, -1) for token in distinct), np.int64, len(distinct))
        scores = np.ones((len(distinct), len(model.languages) + 2))
        scores[at >= 0, :-2] = model.word_logs[at[at >= 0]]
        new = np.flatnonzero(at < 0)
        scores[new] = model.score([distinct[i] for i in new])
        out = []
        for text, own in zip(texts, tokens):
            if not model.languages or not any(map(str.isalpha, text or "")):
                out.append(None)
                continue
            ids, times = np.unique(np.fromiter(map(index.__getitem__, own), np.int64, len(own)), return_counts=True)
            *logs, n = times @ scores[ids]
            others: Counter = Counter()
            if joins and (enough is None or logs[-1] < enough * n):
                for i in np.flatnonzero(at[ids] < 0):
                    for word in WORD.findall(distinct[ids[i]]):
                        if word not in model.words:
                            others[word] += int(times[i])
            keys = word_keys(list(others)).tolist()
            out.append({"logs": logs, "n": n, "others": [{"key": k, "times": t} for k, t in zip(keys, others.values())]})
        return pa.array(out, type=kind)

    return rows.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("line"), run(F.col(text_col).cast("string")).alias("scores"))


def other_gains(found: DataFrame, model: Model) -> DataFrame:
    """What the joined words add to the ``logs`` of each line that has some: (line, gains)."""
    others = found.select("line", F.explode("scores.others").alias("other")).select("line", "other.*")
    sums = (F.sum(F.col("gains")[i] * F.col("times")) for i in range(len(model.languages) + 1))
    return others.join(model.rest, "key").groupBy("line").agg(F.array(*sums).alias("gains"))


def recognised_rows(rows: DataFrame, model: Model, least: float, text_col: str = "text") -> DataFrame:
    """The rows of whose words at least a share ``least`` is recognised, as ``with_language`` counts them.

    Joined words can only add to that share. So most rows pass by what the
    tasks hold, and only the doubtful ones are shuffled.
    """
    found = text_scores(rows, model, text_col, ("*",), least)
    known, needed = F.element_at("scores.logs", -1), least * F.greatest("scores.n", F.lit(1.0))
    if model.rest is None:
        return found.where(known >= needed).select("row.*")
    found = stage(found, "language-scores")
    gains = other_gains(found.where(known < needed), model)
    doubtful = found.where(known < needed).join(gains, "line").where(known + F.element_at("gains", -1) >= needed)
    return found.where(known >= needed).select("row.*").union(doubtful.select("row.*"))


def with_language(rows: DataFrame, model: Model, text_col: str = "text", keep: tuple[str | Column, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of every row as ``row``, with its text's language: (row, lang_pred, score, recognised).

    ``score`` is the language's posterior at the mean log frequency per word,
    so it says how clearly words tell the languages apart whatever the text's
    length. ``recognised`` is the share of the text's words that were learnt
    or have telling n-grams, however many and like the languages are. Null
    texts and texts without a letter are ``und`` with 0 in both, as is
    everything if the model has seen no labelled row. Ties go to the
    first language in alphabetical order.
    """
    found = text_scores(rows, model, text_col, keep)
    logs = F.col("scores.logs")
    if model.rest is not None:
        found = stage(found, "language-scores")
        found = found.select("row", "line", F.struct("scores.logs", "scores.n").alias("scores")).join(other_gains(found, model), "line", "left")
        logs = F.when(F.col("gains").isNull(), logs).otherwise(F.zip_with(logs, "gains", lambda a, b: a + b))
    means = found.select("row", F.transform(logs, lambda x: x / F.greatest("scores.n", F.lit(1.0))).alias("means"))
    means = means.select("row", F.slice("means", 1, len(model.languages)).alias("means"), F.get("means", F.lit(len(model.languages))).alias("recognised"))
    means = means.withColumn("best", F.array_max("means"))
    names = F.array(*map(F.lit, model.languages or [UNKNOWN]))
    spread = F.aggregate("means", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("best")))
    return means.select(
        "row",
        F.coalesce(F.get(names, (F.array_position("means", F.col("best")) - 1).cast("int")), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(1 / spread, F.lit(0.0)).alias("score"),
        F.coalesce("recognised", F.lit(0.0)).alias("recognised"),
    )
