"""How far the sources of each language differ in the words they use.

Every source's word shares form a column over the language's vocabulary. The
vocabulary is put into an order in which equal counts lie together, cut into
blocks, and each column is run-length encoded within a block. Two columns then
differ by one value per stretch between their run boundaries, multiplied by
the stretch's length. A block is the unit of work, so neither a large
vocabulary nor a large source has to fit into one task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysense.llm.common import map_batches, stage, utf8

SCALE = 1_000_000_000
"""Shares are whole numbers of billionths."""
SMOOTHING = 5
"""Occurrences added to every term of the vocabulary in every source."""
MIN_DOCS = 30
TOP_TERMS = 50
BLOCK_TERMS = 4096
HELD_TERMS = 300_000
"""Distinct (source, term) pairs a task counts before it passes them on, to bound its memory."""

#: Letters A-Z become lower case, other ASCII characters but letters become spaces; the rest stays.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Occurrences of each term per language and source, and documents that hold it: (lang, source, term, n, docs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts, docs_with = defaultdict(Counter), defaultdict(Counter)

        def held() -> dict:
            rows = [(*group, term, n, docs_with[group][term]) for group, terms in counts.items() for term, n in terms.items()]
            counts.clear()
            docs_with.clear()
            return dict(zip(("lang", "source", "term", "n", "docs"), map(list, zip(*rows)))) if rows else {}

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = text.translate(FOLD).split()
                counts[lang, source].update(words)
                docs_with[lang, source].update(set(words))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield held()
        if rest := held():
            yield rest

    texts = docs.select(utf8(lang_col).alias("lang"), utf8(source_col).alias("source"), utf8(text_col).alias("text"))
    found = map_batches(texts, run, "lang binary, source binary, term binary, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def vocabulary(counts: DataFrame, min_docs: int) -> DataFrame:
    """The terms that enough documents of a language hold, in blocks: (lang, term, n, sources, block, place).

    ``sources`` lists the term's count in each source that uses it. Sorting by
    that list puts terms with equal counts side by side, and the sort spreads
    a language over as many tasks as it needs.
    """
    per_source = F.array_sort(F.collect_list(F.struct("source", "n")))
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), per_source.alias("sources"))
    ordered = terms.where(F.col("docs") >= min_docs).drop("docs").orderBy("lang", "sources")
    place = F.monotonically_increasing_id()
    return stage(ordered.select("*", F.floor(place / BLOCK_TERMS).alias("block"), (place % BLOCK_TERMS).alias("place")), "vocabulary")


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, exact for counts of any size."""
    whole = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", whole, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def encode_runs(places: np.ndarray, shares: np.ndarray, rest: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A column as the starts of its runs of equal values and those values; places not named hold ``rest``."""
    column = np.full(length, rest, np.int64)
    column[places] = shares
    starts = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
    return starts, column[starts]


def run_difference(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], length: int) -> int:
    """The sum of absolute differences of two run-length encoded columns."""
    starts = np.union1d(one[0], other[0])
    p, q = (values[np.searchsorted(at, starts, "right") - 1] for at, values in (one, other))
    return int(np.abs(p - q) @ np.diff(starts, append=length))


def block_differences(rows: pa.Table) -> pa.Table:
    """The differences of all pairs of sources over one block of a language's vocabulary."""
    rows = rows.combine_chunks()
    length, first = (rows[c][0].as_py() for c in ("length", "first"))
    cells = rows["cells"].chunk(0)
    ends = np.cumsum(cells.value_lengths().to_numpy())
    places, shares = (cells.flatten().field(c).to_numpy() for c in ("place", "p"))
    columns = [encode_runs(at - first, p, rest, length) for at, p, rest in zip(np.split(places, ends[:-1]), np.split(shares, ends[:-1]), rows["rest"].to_pylist())]
    pairs = [(one, other, run_difference(p, q, length)) for (one, p), (other, q) in combinations(zip(rows["source"].to_pylist(), columns), 2)]
    one, other, values = (pa.array([p[i] for p in pairs], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64())))
    return pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(pairs), pa.string()), "one": one, "other": other, "value": values})


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Ranked differences between the sources of each language: (lang, source, part, item, value, rank).

    Part ``pair`` ranks the other sources of the language by how much their
    word shares differ, summed over the vocabulary; part ``term`` lists the
    source's ``top_terms`` most over-used terms against the whole language.
    Values are billionths of all words. A null text, language or source reads
    as an empty one, and repeated rows count each time. Sources without any
    term of the vocabulary still take part; a language without a vocabulary
    gives differences of 0. An empty table gives no rows.

    The result has a row per pair of sources of a language, so a source should
    be a site or a collection, not a single page.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))))
    terms = vocabulary(term_counts(docs, text_col, lang_col, source_col), min_docs)
    terms = terms.select(F.col("lang").cast("string"), F.col("term").cast("string"), "n", "sources", "block", "place")
    used = terms.select("lang", "term", "block", "place", F.col("n").alias("lang_n"), F.inline("sources")).withColumn("source", F.col("source").cast("string"))

    totals = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.distinct().join(sizes, ["lang", "source"], "left").join(totals, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    groups = stage(groups, "source-sizes")
    shared = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    cells = shared.groupBy("lang", "block", "source").agg(F.collect_list(F.struct("place", "p")).alias("cells"))
    blocks = terms.groupBy("lang", "block").agg(F.count("*").alias("length"), F.min("place").alias("first"))
    rest = share(F.lit(0), F.col("total"), F.col("terms"))
    columns = blocks.join(groups.where("terms > 0").select("lang", "source", rest.alias("rest")), "lang").join(cells, ["lang", "block", "source"], "left")
    columns = columns.withColumn("cells", F.coalesce("cells", F.array().cast(cells.schema["cells"].dataType)))
    differences = columns.groupBy("lang", "block").applyInArrow(block_differences, "lang string, one string, other string, value bigint")
    both = differences.select("lang", F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item")))).alias("pair"), "value")
    summed = both.groupBy("lang", "pair.source", "pair.item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(summed, ["lang", "source", "item"], "left").na.fill(0, ["value"])

    over_used = (F.col("p") - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value")
    telling = shared.select("lang", "source", F.col("term").alias("item"), over_used).where("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = ((pairs, "pair", F.lit(True)), (telling, "term", F.col("rank") <= top_terms))
    one, two = (df.withColumn("rank", rank).where(kept).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for df, part, kept in parts)
    return one.unionByName(two)
