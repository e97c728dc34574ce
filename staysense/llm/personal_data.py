"""Personal data in text: fixed formats, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers with a fixed format are the
seeds. The words that stand before them become patterns; patterns and the
identifier-like strings they introduce then vote for each other over a few
rounds. Patterns that mostly introduce personal data mark the strings behind
them that no fixed format covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysense.llm.common import stage

#: Format, a cheap test a text must pass to hold it, and what a match must fulfil. The kinds' order breaks ties.
#: Possessive quantifiers keep long texts from backtracking.
KINDS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@", "true"),
    "ip": (r"[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]", "forall(split(hit, '[.]'), part -> coalesce(try_cast(part as int), 256) <= 255)"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", "length(digits) between 12 and 19 and luhn_check(digits)"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "length(digits) between 9 and 15"),
}
#: Strings that may be identifiers: addresses with the at sign spelled out, account numbers in groups, codes that mix
#: letters and digits, and runs of digits with separators.
CANDIDATE = "|".join((
    r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]{3,64}",
    r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9./-])(?=[A-Za-z./-]*+[0-9])(?=[0-9./-]*+[A-Za-z])[A-Za-z0-9](?:[./-]?[A-Za-z0-9]){5,63}+(?![A-Za-z0-9])",
    r"[(+]?[0-9][0-9\x20()./-]{5,30}[0-9]",
))
CANDIDATE_TEST = r"[0-9][0-9\x20()./-]{5}|[(\[]at[)\]]|[A-Za-z][./-]?[0-9]|[0-9][./-]?[A-Za-z]"
ROUNDS = 3
MIN_CONFIDENCE = 0.5
MIN_SEEDS = 3

SPAN = "struct<first: int, kind: string, until: int, hit: string>"


def spans(text: str, kind: str, pattern: str) -> str:
    """SQL for all matches of ``pattern`` in column ``text``, with their positions in code points.

    The text between the matches, from ``split``, gives their distances; the
    text behind the last match has no match of its own.
    """
    span = "named_struct('first', acc.at + length(x.gap), 'kind', '{0}', 'until', acc.at + length(x.gap) + length(x.hit), 'hit', x.hit)"
    return f"""aggregate(
        zip_with(regexp_extract_all({text}, r"{pattern}", 0), split({text}, r"{pattern}", -1), (hit, gap) -> named_struct('hit', hit, 'gap', gap)),
        named_struct('at', 0, 'found', cast(array() as array<{SPAN}>)),
        (acc, x) -> if(x.hit is null, acc, named_struct('at', acc.at + length(x.gap) + length(x.hit), 'found', array_append(acc.found, {span.format(kind)}))),
        acc -> acc.found)"""


def formatted(text: str) -> Column:
    """All spans of the fixed formats; matches that fail their kind's test are dropped."""
    parts = []
    for kind, (pattern, test, condition) in KINDS.items():
        digits = "regexp_replace(s.hit, '[^0-9]', '')"
        condition = condition.replace("digits", digits).replace("split(hit", "split(s.hit")
        parts.append(f"""case when {text} rlike r"{test}" then filter({spans(text, kind, pattern)}, s -> {condition}) else cast(array() as array<{SPAN}>) end""")
    return F.expr(f"concat({', '.join(parts)})")


def spelled(spans: str) -> Column:
    """``kind:start:end`` of each span, by start and then in the kinds' order, comma-joined."""
    order = f"array_position(array({', '.join(repr(k) for k in KINDS)}), s.kind)"
    return F.expr(
        f"""array_join(transform(array_sort(transform({spans}, s -> struct(s.first, {order} as rank, s.until, s.kind))), s -> concat_ws(':', s.kind, s.first, s.until)), ',')"""
    )


def words(text: str) -> str:
    """SQL for the words of a text, lower-cased with digits as 0. A colon, equals or number sign ends a word."""
    return rf"""filter(split(lower(regexp_replace(regexp_replace({text}, '([:=#])', '$1 '), '[0-9]', '0')), r"\s+"), w -> w <> '')"""


def before(text: str, at: str) -> str:
    """SQL for the contexts of a string at a position: keys of the last word before it and of the last two.

    They are sought in the 400 characters before it; a word that begins
    further ahead is no context.
    """
    seen = rf"""if({at} > 400, regexp_replace(substring({text}, {at} - 399, 400), r"^\S+", ''), substring({text}, 1, {at}))"""
    return f"transform(array({words(seen)}), w -> concat(transform(slice(reverse(w), 1, 1), x -> xxhash64(x)), if(size(w) > 1, array(xxhash64(try_element_at(w, -2), try_element_at(w, -1))), cast(array() as array<bigint>))))[0]"


def scored_patterns(strings: DataFrame, uses: DataFrame) -> DataFrame:
    """Patterns of high confidence: (context, kind, confidence).

    ``strings`` has one row per string behind a context: context, kind (null
    for strings of no fixed format), item. ``uses`` tells how often each
    context occurs. A context's confidence in a kind is the share of its uses
    that introduce strings believed to be of that kind. Strings of a fixed
    format are believed fully, others as much as their best context. Those
    behind a confident context are seeds of the next round, so that contexts
    which never introduce a fixed format are found too.
    """
    edges = stage(strings.groupBy("context", "kind", "item").agg(F.count("*").alias("n")).join(uses, "context"), "pattern-strings")
    belief = edges.where("kind is not null").select("item", "kind").distinct().withColumn("belief", F.lit(1.0))
    seeds = belief
    for _ in range(ROUNDS):
        belief = stage(belief, "pattern-strings").withColumnRenamed("kind", "as_kind")
        patterns = (
            edges.join(belief, "item").groupBy("context", "as_kind")
            .agg((F.sum(F.col("n") * F.col("belief")) / F.max("uses")).alias("confidence"), F.count_if(F.col("belief") >= MIN_CONFIDENCE).alias("seeds"))
            .where(F.col("seeds") >= MIN_SEEDS).select("context", F.col("as_kind").alias("kind"), F.least("confidence", F.lit(1.0)).alias("confidence"))
        )
        patterns = stage(patterns, "patterns")
        unseen = edges.where("kind is null").select("context", "item").join(patterns, "context").groupBy("item", "kind").agg(F.max("confidence").alias("belief"))
        belief = seeds.unionByName(unseen.join(seeds.select("item"), "item", "left_anti"))
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).groupBy("context").agg(best).select("context", "best.*")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text: (doc_id, base, added).

    ``base`` holds the spans of a fixed format, ``added`` those found by
    context; each span has first (from 0), kind, until (exclusive) and hit.
    An added span overlaps no base span. A pattern needs ``MIN_SEEDS``
    different seeds, of a fixed format or found by earlier patterns, and must introduce personal data in half of its uses in
    all texts. Null and empty texts have no span, and
    each row is searched, repeated rows too.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("line"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    none = f"cast(array() as array<{SPAN}>)"
    found = rows.withColumn("base", formatted("text")).withColumn(
        "other", F.expr(f"""case when text rlike r"{CANDIDATE_TEST}" then {spans('text', 'other', CANDIDATE)} else {none} end""")
    )
    found = found.withColumn("other", F.expr("filter(other, c -> not exists(base, b -> b.first < c.until and c.first < b.until))"))
    context = "transform({0}, s -> struct(" + before("text", "s.first") + " as contexts, s.first, s.kind, s.until, s.hit))"
    found = stage(
        found.select("doc_id", "line", "base", F.expr(context.format("base")).alias("seeds"), F.expr(context.format("other")).alias("other")), "personal-data"
    )
    strings = found.select(F.explode(F.concat("seeds", "other")).alias("s"))
    strings = stage(strings.select(F.explode("s.contexts").alias("context"), F.expr("nullif(s.kind, 'other')").alias("kind"), F.col("s.hit").alias("item")), "pattern-strings")
    # Only contexts before enough different strings can become patterns.
    seeded = strings.groupBy("context").agg(F.count_distinct("item").alias("items"))
    seeded = stage(seeded.where(F.col("items") >= MIN_SEEDS).select("context"), "contexts")

    # How often each of these contexts occurs, whatever follows it. They are counted before the join, by key.
    pairs = "zip_with(slice(w, 1, size(w) - 1), slice(w, 2, size(w) - 1), (a, b) -> xxhash64(a, b))"
    keys = rows.select(F.expr(words("text")).alias("w")).where("size(w) > 0").select(F.explode(F.expr(f"concat(transform(w, x -> xxhash64(x)), {pairs})")).alias("context"))
    uses = keys.groupBy("context").agg(F.count("*").alias("uses")).join(seeded, "context", "left_semi")
    patterns = scored_patterns(strings, stage(uses, "contexts"))

    unseen = found.select("line", F.explode("other").alias("s")).select("line", F.explode("s.contexts").alias("context"), "s.first", "s.until", "s.hit")
    # Both contexts of a string may be patterns; the surer one gives its kind.
    behind = unseen.join(stage(patterns, "patterns"), "context").groupBy("line", "first", "until", "hit").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    added = behind.groupBy("line").agg(F.collect_list(F.struct("first", "kind", "until", "hit")).alias("added"))
    return found.join(added, "line", "left").select("doc_id", "base", F.coalesce("added", F.expr(none)).alias("added"))
