"""Personal data, licences, source mixing, token packing and the queries over a folder."""

import math
import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staysense.llm import licenses, personal_data, queries, source_mixing, token_packing

WORDS = "north river stone market window bridge garden letter summer engine".split()

# Every address and number below is made up for these tests.
FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_formatted_spans_match_plain_search(spark):
    rng = random.Random(8)
    parts = ["a@b.co_x@y.zz", "x.y+1@mail-1.example.com", "@a.b", "a@b", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "99999999999999999999.1.1.1"]
    parts += ["4111 1111-1111 1111", "4111111111111112", "1" * 40, "+1 (017) 555-7713", "+49.30.123456 ", "+1", "é漢😀", "\n", "word", "++1-23-456-789-0"]
    texts = ["".join(rng.choice(("", " ", "-", ".")) + rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "a" * 200_000, "1-" * 50_000, "a@" + "b." * 20_000 + "c"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, base string, s string").repartition(4)
    got = {r[0]: r[1] for r in personal_data.personal_data(docs).select("doc_id", personal_data.spelled("base")).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), n, m.end(), k) for n, (k, p) in enumerate(FORMATS.items()) for m in re.finditer(p, text or "") if valid(k, m.group())]
        assert got[i] == ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found)), text


def test_contexts_reveal_unformatted_numbers(spark):
    """Numbers without a country code are found behind words that mostly introduce phone numbers, and only there."""
    texts = [f"please call me under +1 (212) 555-01{i:02} today" for i in range(12)]
    texts += ["please call me under 212 555 0199 today", "the lot weighs about 212 555 0199 grams", "me under the bridge"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    added = {r.doc_id: [(s.kind, s.hit) for s in r.added] for r in personal_data.personal_data(docs).collect()}
    assert added.pop(12) == [("phone", "212 555 0199")]
    assert not any(added.values())
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_found_identifiers_reveal_further_contexts(spark):
    """Account numbers with letters are found behind a known context, and by them a context without any fixed format."""
    accounts = ["DE12 3456 7890 1234 5678 90", "GB98ABCD12345678901234", "X12-998-77B", "FR76 1234 5678 9012 3456 7890 123"]
    texts = [f"pay to account {number} now" for number in ["4111 1111 1111 1111", "5500 0000 0000 0004", "4012888888881881", "4222222222222", "6011000000000004", *accounts]]
    texts += [f"refund goes into {number} today" for number in [*accounts, "NL00BANK0123456789"]] + ["part of model AB-1234-C is sold"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    added = {r.doc_id: [s.hit for s in r.added] for r in personal_data.personal_data(docs).collect()}
    assert [added[i] for i in range(len(texts))] == [[]] * 5 + [[a] for a in accounts] * 2 + [["NL00BANK0123456789"], []]


def test_contexts_are_judged_by_their_uses_in_all_texts(spark):
    """Words that mostly stand before plain words reveal nothing, though all texts with long numbers have an address behind them."""
    texts = [f"the note was sent to user{chr(97 + i)}@example.com" for i in range(6)] + ["it was sent to the printer"] * 40
    docs = spark.createDataFrame(list(enumerate([*texts, "parcel 5550 sent to 212 555 0199 yesterday", "it was sent to 212 555 0198 again"])), "doc_id bigint, text string")
    assert not any(r.added for r in personal_data.personal_data(docs).collect())


@pytest.mark.parametrize("gap", [": ", ":", " : "])
def test_a_label_is_a_context_whatever_stands_before_it(spark, gap):
    """The names before a label vary; the label alone introduces the numbers. Plain numbers in prose stay."""
    names = ["Jane Roe", "Al Low", "Kim Poe", "Ann Doe", "Bo Moe", "Cy Coe", "Di Joe", "Ed Zoe"]
    texts = [f"{name} /\nPhone{gap}+1 (212) 555-01{i:02}" for i, name in enumerate(names)] + [f"Max Foe\nPhone{gap}212 555 0199", "it weighs 212 555 0199 grams in all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    added = {r.doc_id: [(s.kind, s.hit) for s in r.added] for r in personal_data.personal_data(docs).collect()}
    assert added.pop(8) == [("phone", "212 555 0199")]
    assert not any(added.values())


def test_licences_by_notice_and_by_folder(spark):
    files = {
        "a/LICENSE": "MIT License\n\nReleased under the MIT License.",
        "a/x.py": "def f(): pass",
        "a/b/c/y.py": "north river",
        "a/b/z.py": "# Licensed under the Apache License, Version 2.0\ncode",
        "a/d/COPYING.txt": "This work is licensed under the GNU General Public License, version 3.",
        "a/d/e/w.py": None,
        "ab/v.py": "the version of the work is under the bridge",
        "top.py": "",
        None: "Released under the MIT License.",
    }
    rows = [(i, p, t, "x", "y") for i, (p, t) in enumerate(files.items())]
    rows += [(100 + i, f"filler/{i}", " ".join(random.Random(i).choices(WORDS, k=40)), "x", "y") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, path string, text string, folder string, license string")
    got = {r.path: (r.license, r.license_folder) for r in licenses.file_licenses(docs).collect()}
    want = {"a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a/"), "a/b/c/y.py": ("MIT", "a/"), "a/b/z.py": ("Apache-2.0", None), None: ("MIT", None)}
    want |= {"a/d/COPYING.txt": ("GPL-3.0", None), "a/d/e/w.py": ("GPL-3.0", "a/d/"), "ab/v.py": (None, None), "top.py": (None, None)}
    assert {p: got[p] for p in files} == want
    assert licenses.file_licenses(docs.limit(0)).count() == 0


def test_standard_licence_texts_without_a_title(spark):
    def wrapped(text, mark=""):
        return "\n".join(mark + line for line in textwrap.wrap(text, 70))

    bsd = licenses.BSD_GRANT + licenses.BSD_NAMES
    files = {
        "m/LICENSE": ("MIT", "Copyright (c) 2020 A. Author\n\n" + wrapped(licenses.MIT_GRANT) + "\n\n" + wrapped(licenses.MIT_REST)),
        "m/x.py": ("MIT", "x = 1"),
        "b/COPYING": ("BSD-3-Clause", "Copyright 2021 A. Author\n\n" + wrapped(bsd) + "\n\n" + wrapped(licenses.BSD_REST)),
        "c/y.py": ("BSD-2-Clause", "# Copyright 2021 A. Author\n#\n" + wrapped(licenses.BSD_GRANT, "# ") + "\n#\n" + wrapped(licenses.BSD_REST, "# ") + "\nimport os\n"),
        "d/z.c": ("GPL-2.0", "/*\n" + wrapped(licenses.TEMPLATES["GPL-2.0"][1], " * ") + "\n */\nint x;"),
        "e/w.txt": ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        "f/v.txt": (None, "a copy of this software\nis sold with the files\nwithout any charge"),
    }
    rows = [(i, p, t) for i, (p, (_, t)) in enumerate(files.items())]
    rows += [(100 + i, f"filler/{i}", " ".join(random.Random(i).choices(WORDS, k=40))) for i in range(60)]
    got = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(rows, "doc_id bigint, path string, text string")).collect()}
    assert {p: got[p] for p in files} == {p: name for p, (name, _) in files.items()}


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 40))), s) for i, s in enumerate(["big"] * 600 + ["mid"] * 150 + ["low"] * 60 + [None] * 30)]
    rows += [(2000, None, "low"), (2001, "", "mid")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, source string, words string, block int").repartition(4)


@pytest.mark.parametrize("block_words", [200, 1_000_000])
def test_sources_reach_their_weights(sources, monkeypatch, block_words):
    monkeypatch.setattr(source_mixing, "BLOCK_WORDS", block_words)
    mixed = source_mixing.mix_sources(sources, max_passes=2.5)
    assert mixed.schema == sources.schema
    size = {r.doc_id: len((r.text or "x").split()) or 1 for r in sources.collect()}
    own, got, times = Counter(), Counter(), Counter()
    for r in sources.collect():
        own[r.source] += size[r.doc_id]
    for r in mixed.collect():
        got[r.source] += size[r.doc_id]
        times[r.doc_id] += 1
    assert set(times) == set(size)  # no document is left out
    exponent = 1 - math.log(2.5) / math.log(own["big"] / own[None])
    for source, words in own.items():
        wanted = words * (own["big"] / words) ** (1 - exponent)
        assert abs(got[source] - wanted) <= 41  # the last document may not fit
    assert max(times.values()) <= 3 and all(times[r.doc_id] == 1 for r in sources.where("source = 'big'").collect())


def test_exponent_reaches_the_target_entropy(spark):
    tokens = [900, 80, 20]
    sizes = spark.createDataFrame([(str(n), n) for n in tokens], "source string, words bigint")

    def entropy(exponent):
        p = np.array(tokens, float) ** exponent
        return float(-(p / p.sum() * np.log(p / p.sum())).sum())

    assert entropy(source_mixing.temperature(sizes, target_entropy=0.8)) == pytest.approx(0.8, abs=1e-3)
    assert source_mixing.temperature(sizes, target_entropy=0.1) == 1.0
    assert source_mixing.temperature(sizes, target_entropy=5.0) == 0.0
    assert source_mixing.temperature(sizes.limit(0)) == 1.0


def test_mixing_nothing_gives_nothing(sources):
    assert source_mixing.mix_sources(sources.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_shares_follow_the_mix(spark, sources, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    extra = spark.createDataFrame([(3000, "see <|endoftext|> here", "low", "x", 1), (3001, None, "blank", "x", 1)], sources.schema)
    docs = sources.union(extra)
    sizes = token_packing.token_counts(docs, tokenizer).select("row.doc_id", "row.source", "tokens")
    got = {r.source: r for r in source_mixing.source_shares(sizes, *source_mixing.mixing_plan(docs)).collect()}
    before, after = Counter(), Counter()
    for counts, rows in ((before, docs), (after, source_mixing.mix_sources(docs))):
        for r in rows.collect():
            counts[r.source] += len(plain.encode(r.text or "", add_special_tokens=False).ids)
    assert {s: (r.tokens_before, r.tokens_after) for s, r in got.items()} == {s: (n, after[s]) for s, n in before.items()}
    for r in got.values():
        assert r.share_before == pytest.approx(before[r.source] / before.total()) and r.share_after == pytest.approx(after[r.source] / after.total())
    assert sum(r.weight for r in got.values()) == pytest.approx(1)
    assert source_mixing.source_shares(sizes.limit(0), *source_mixing.mixing_plan(docs.limit(0))).count() == 0


@pytest.mark.parametrize("special", [True, False])
def test_cached_ids_equal_the_tokenizers(tokenizer, special):
    rng = random.Random(12)
    parts = ["word", "Don't", "'s", "é", "漢字", "😀", "  ", "\n", " \n ", "\t", " ", "　", "12,5", "<|endoftext|>", "x\ny", "", "'", "--", "\x1c"]
    texts = [rng.choice((" ", "", " ")).join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = not special
    cache = token_packing.WordCache(token_packing.load_encoding(tokenizer), special)
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        for text, got, want in zip(some, cache.encode(some), plain.encode_batch(some, add_special_tokens=False)):
            assert got.tolist() == want.ids, repr(text)


@pytest.mark.parametrize("counts", [{3: 5, 7: 5, 10: 2}, {6: 9}, {1: 100}, {9: 3, 8: 3, 2: 2, 1: 1}, {4: 3, 3: 4, 2: 7}, {}])
def test_plans_use_every_piece_once(counts):
    sizes = np.zeros(11, np.int64)
    for n, k in counts.items():
        sizes[n] = k
    plan, used = token_packing.plan_sequences(sizes), Counter()
    for times, lengths in plan:
        assert times > 0 and sum(lengths) <= 10
        for n in lengths:
            used[n] += times
    assert used == Counter(counts)


def test_complements_are_exact():
    free = np.zeros(101, np.int64)
    free[[10, 20, 45]] = 1, 2, 1
    assert token_packing.complement(free, 45) == (45,)
    assert token_packing.complement(free, 40) == (20, 20)
    assert token_packing.complement(free, 50) == (20, 20, 10)
    assert token_packing.complement(free, 60) is None


def test_packed_pieces_restore_the_documents(spark, tokenizer):
    rng = random.Random(7)
    texts = {i: " ".join(rng.choices(WORDS, k=rng.randint(0, 90))) for i in range(300)} | {300: None, 301: "", 302: "stone " * 5000}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id bigint, text string, part string, rank int").repartition(5)
    got = token_packing.pack(token_packing.pieces(docs, tokenizer, max_tokens=64), max_tokens=64).collect()
    plain, by_doc, places = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == [*plain.encode(text or "", add_special_tokens=False).ids, token_packing.END_ID]
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    for slots in places.values():
        ends = [0]
        for offset, length in sorted(slots):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(places) <= 1.02 * math.ceil(sum(r.length for r in got) / 64) + 1
    assert token_packing.pack(token_packing.pieces(docs.limit(0), tokenizer)).count() == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components, queries.exact_copy_groups, queries.document_quality, queries.document_languages,
        queries.repeated_line_removal, queries.personal_data_spans, queries.packed_sequences, queries.mixed_sources,
    ],
)
def test_queries_cover_every_document_with_nulls(spark, odd, query):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = query(spark, odd)
    assert got.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert "doc_id" in got.columns and got.where(F.col("doc_id").isNull()).count() == 0
