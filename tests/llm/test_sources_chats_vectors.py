"""Source divergence, chat formatting and vector codes against plain versions of their definitions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from staysense.llm import chat_format, queries, source_divergence, vector_codes


def plain_divergence(rows, min_docs, top):
    docs_with, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((x or "" for x in row) for row in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs_with[lang].update(set(words))
        counts[lang, source].update(words)
    for lang in docs_with:
        kept = [w for w, n in docs_with[lang].items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(found):
            total = sum(found[w] for w in kept)
            return {w: 1 + 10**9 * (found[w] + 5) // (total + 5 * len(kept)) for w in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in sources if o != s)
            terms = sorted((q[w] - p[s][w], w.encode()) for w in kept if sources[s][w] and p[s][w] > q[w])[:top]
            out |= {(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block", [3, 4096])
def test_source_divergence_matches_its_definition(spark, monkeypatch, block):
    """Blocks smaller than the vocabulary, null and empty columns, ties, repeated rows and sources without a known word."""
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    rng = random.Random(4)
    words = ["Über", "über", "the", "The", "A1b", "漢字", "x_y", "end.", "é", "q" * 30_000, "zebra"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 9))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None])) for _ in range(150)]
    rows += rows[:20] + [(None, "en", "a"), ("", "xx", "a"), ("once", "xx", "b"), ("12 34", "en", "silent")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, item string, n int").repartition(3)
    got = [tuple(r) for r in source_divergence.source_divergence(docs, min_docs=4, top_terms=3).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 4, 3)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


# The texts below are made up to look like turn marks and their escaped forms.
HOSTILE = ["<|endoftext|>", "<\\|endoftext|>", "<\\\\|endoftext|>", "<", "|endoftext|>", "<\\", " ", "\n", "  hi", "é漢😀", "", "\\### Assistant: </turn> ok", "a" * 50_000]


def test_escaped_texts_hold_no_mark_and_come_back():
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices(HOSTILE[:8], k=rng.randint(0, 8)))
        assert chat_format.MARK not in chat_format.escape(text)
        assert chat_format.unescape(chat_format.escape(text)) == text


def test_conversations_come_back_from_ids_and_mask(spark):
    rng = random.Random(6)
    turns = [(c, t, rng.choice(["user", "assistant", "assistant", "system", None, "<|endoftext|>"]), rng.choice([*HOSTILE, None])) for c in range(60) for t in range(rng.randint(1, 7))]
    turns += [(None, None, None, None), (1, 0, "assistant", "<\\"), (1, 0, "assistant", "<\\")]
    wanted = defaultdict(list)
    for conv, turn, role, text in turns:
        wanted[conv].append((-1 if turn is None else turn, role or "", text or ""))
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, ids string").repartition(3)
    got = {r.conv_id: r for r in queries.conversation_digests(table).collect()}
    assert got.keys() == wanted.keys()
    for conv, found in got.items():
        whole = sorted(wanted[conv])
        learnt = "".join(text for _, role, text in whole if role == "assistant")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in ("".join(f"{r}\n{t}\n" for _, r, t in whole), learnt)]
        assert (found.n_turns, found.turns_sha256, found.loss_chars, found.loss_sha256) == (len(whole), digests[0], len(learnt), digests[1])
    assert queries.conversation_digests(table.limit(0)).count() == 0


def plain_codes(rows, rounds):
    kept = sorted((i, [int(np.floor(4096 * np.float32(x))) for x in v]) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v))
    vectors = np.array([v for _, v in kept]).reshape(len(kept), 8, -1)
    books = vectors[:16].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distances = ((vectors[:, :, None] - books) ** 2).sum(axis=3)
        code = distances.argmin(axis=2)
        if last:
            return sorted((i, c, e) for (i, _), c, e in zip(kept, code.tolist(), distances.min(axis=2).sum(axis=1).tolist())), books
        for p, k in np.ndindex(books.shape[:2]):
            if (held := vectors[code[:, p] == k, p]).size:
                books[p, k] = held.sum(axis=0) // len(held)


@pytest.mark.parametrize("count", [1, 9, 400])
def test_vector_codes_match_full_comparison(spark, count):
    """Few vectors, repeated and equal ones, and broken ones, which are left out."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.1).astype(np.float32).tolist()) for i in range(count)]
    rows += [(i, rows[0][1]) for i in range(count, count + 3)] + rows[:2]
    odd = [(-5, None), (-4, [None] * 16), (-3, [float("nan")] * 16), (-2, [float("-inf")] + [0.0] * 15), (-1, [])]
    table = spark.createDataFrame([(i, v, i % 3 or None, 0) for i, v in rows + odd], "vec_id bigint, embedding array<float>, label int, code int").repartition(3)
    coded, books = vector_codes.compress_vectors(table)
    want, want_books = plain_codes(rows + odd, 6)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == want and (books == want_books).all()
    empty, books = vector_codes.compress_vectors(table.where("vec_id < 0"))
    assert empty.count() == 0 and books.size == 0


def test_bounds_spare_most_comparisons():
    """Once the entries have settled, only parts near a border are compared with all entries again."""
    rng = np.random.default_rng(8)
    parts = (rng.normal(size=(5, 1, 4)).repeat(400, axis=0) * 4096 + rng.normal(size=(2000, 1, 4)) * 99).astype(np.int64)
    history = np.array([parts[::400].swapaxes(0, 1)])
    state = np.zeros((2000, 1), np.int8), np.zeros((2000, 1), np.float32), np.zeros((2000, 1), np.int8)
    assert vector_codes.assign(parts, history, *state)[1] == 2000
    moved = np.concatenate([history, history + 40])
    errors, compared = vector_codes.assign(parts, moved, *state)
    assert compared < 100 and (errors[:, 0] == vector_codes.nearest(parts[:, 0], moved[-1][0])[1]).all()


def test_registered_vector_and_source_jobs_cover_their_tables(spark, odd):
    vectors = spark.read.parquet(os.path.join(odd, "embeddings.parquet"))
    assert queries.compressed_vectors(spark, odd).count() == vectors.where("embedding is not null and forall(embedding, x -> x is not null)").count()
    assert queries.divergent_sources(spark, odd).select("lang").distinct().count() > 1
