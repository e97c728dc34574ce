"""Exact copies, near-duplicates, shared lines and connected components against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from staysense.llm import exact_copies, repeated_lines, simhash
from staysense.llm.components import connected_components

WORDS = "north river stone market window bridge garden letter summer engine copper saddle".split()
DOCS = "doc_id bigint, text string, digest string, word string, `row` string"


@pytest.fixture(scope="module")
def texts():
    """Made-up rows with copies, near copies, odd white space, nulls, blanks and a very long text."""
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(40)]
    rows = base + base[:9] + [b.replace(" ", "\t \n", 2) for b in base[:6]] + [b.upper() for b in base[:5]]
    rows += [b + " ending" for b in base[20:30]]
    rows += [None, "", " ", "\n", " ", "É" * 30, " ".join(rng.choices(WORDS, k=60_000))]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have the names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in texts.items()], DOCS).repartition(5)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: chr(ord(m.group()) + 32), text or "")


@pytest.mark.parametrize("counters", [2, 2048])
def test_exact_copies_match_grouping(docs, texts, counters):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies.exact_copies(docs, counters=counters).collect()} == want


def test_frequent_values_are_found_and_few(spark):
    rows = spark.createDataFrame([(bytes([i % 7 if i % 3 else 200]),) for i in range(900)], "v binary").repartition(6)
    found = {bytes(r.v) for r in exact_copies.frequent(rows, "v", counters=4).collect()}
    assert bytes([200]) in found and len(found) <= 4


def fingerprint(text):
    words = words_of(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def linked(prints, max_bits):
    """Components over all pairs."""
    top = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = {k: new if v == old else v for k, v in top.items()}
    return top


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    tops = linked(prints, 2)
    got = {r.doc_id: (r.simhash & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], tops[i]) for i in texts}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("shard_limit", [1, 1024])
def test_links_connect_like_all_pairs(spark, max_bits, shard_limit):
    """With BK-trees, and with every shard treated as too large for one."""
    rng = random.Random(max_bits)
    prints = {}
    for centre in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(12):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            if value not in prints.values():
                prints[len(prints)] = value
    nodes = spark.createDataFrame([(i, simhash.signed(p)) for i, p in prints.items()], "node bigint, simhash bigint")
    links = simhash.fingerprint_links(nodes, max_bits, shard_limit)
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 * max_bits * len(prints) for a, b in links.collect())
    found = dict(connected_components(links).collect())
    assert {i: found.get(i, i) for i in prints} == linked(prints, max_bits)


def test_bk_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    prints = [rng.getrandbits(12) for _ in range(300)]
    tree = simhash.BKTree()
    for i, p in enumerate(prints):
        tree.add(p, i)
    for p in prints[:40]:
        assert sorted(tree.within(p, 2)) == [i for i, q in enumerate(prints) if (p ^ q).bit_count() <= 2]


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(4)).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in (200, 201, 202)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("sent_bits", [64, 1 << 26])
def test_shared_lines_stay_in_the_last_document(spark, monkeypatch, sent_bits):
    """Also when the filters are too small to tell any lines or documents apart."""
    monkeypatch.setattr(repeated_lines, "MARKED_BITS", sent_bits)
    rng = random.Random(9)
    lines = [" ".join(rng.choices(WORDS, k=n)) for n in (3, 4, 5, 6, 1, 2)] + ["é" * 19, "é" * 20, "", "  ", "short"]
    texts = {i: "\n".join(rng.choice(("", " ", "\t")) + rng.choice((l, l.title())) for l in rng.choices(lines, k=rng.randint(0, 6))) for i in range(30)}
    texts |= {30: None, 31: "", 32: "\n".join(lines) * 300}
    holders = defaultdict(set)

    def key(line):
        return lower(line.strip(" \t\n\r\x0b\x0c"))

    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        own = (t or "").split("\n")
        left = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(left), len(own), len(own) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts.items()], "doc_id bigint, text string, lines string, remaining string").repartition(4)
    got = repeated_lines.without_repeated_lines(docs, sent_bits=sent_bits).select("row.doc_id", "remaining.*").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_filters_grow_with_the_lines(spark, monkeypatch):
    """Few lines that occur once become suspects, however many there are and however often tasks send theirs."""
    monkeypatch.setattr(repeated_lines, "FLUSH", 500)
    sizes = []
    for n in (40, 400):
        rows = [(i, "\n".join(f"line {j} of document {i} stands alone" for j in range(50)) + f"\nline {i % 10} stands in several documents") for i in range(n)]
        words = repeated_lines.suspects(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6), "text", 20, 1 << 26)
        alone = [f"line {j} of document {i} stands alone".encode() for i in range(n) for j in range(50)]
        shared = [f"line {i} stands in several documents".encode() for i in range(10)]
        assert repeated_lines.has(words, repeated_lines.positions(shared, len(words) << 6)).all()
        assert repeated_lines.has(words, repeated_lines.positions(alone, len(words) << 6)).mean() < 0.05
        sizes.append(len(words))
    assert sizes[1] > sizes[0]


def test_texts_that_lose_nothing_are_told_apart(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("x").alias("row"))
    whole, cut = repeated_lines.parted(rows, rows.where("doc_id % 10 = 0").select("doc_id"))
    assert {r.doc_id for r in cut.collect()} >= set(range(0, 2000, 10)) and cut.count() < 400
    assert whole.count() + cut.count() == 2000


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "one line that is long enough"), (1, "one line that is long enough"), (1, "one line that is long enough"), (2, "one line that is long enough")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    copies = exact_copies.exact_copies(docs)
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in copies.collect()) == [(0, 1, 4, False), (1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False)]
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {1}
    assert simhash.without_near_duplicates(docs).count() == 3
    # Two documents have the line, one of them twice; the row without an id does not count.
    assert {r.n for r in repeated_lines.without_repeated_lines(docs).select("remaining.n_dropped").toDF("n").collect()} == {0}
    for run in (exact_copies.exact_copies, simhash.near_duplicates, simhash.without_near_duplicates, repeated_lines.without_repeated_lines):
        assert run(docs.limit(0)).count() == 0
