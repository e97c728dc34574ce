"""Line-first quality rules: clean the lines, then judge what is left.

Each line is tested for broken punctuation, navigation and boilerplate, and
runs of short lines for menus.
Failing lines are removed, and a document that loses too much of its text
that way is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysense.llm.common import map_batches, utf8

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_LOST_SHARE = 0.4
SYMBOLS = b"#*$%&|<>"

#: Phrases of page furniture: consent banners, script notices, footers and share buttons.
BOILERPLATE = re.compile(
    rb"all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    rb"|lorem ipsum|click here|read more|sign up for|subscribe to our|share on (?:facebook|twitter)|skip to (?:main )?content"
    rb"|alle rechte vorbehalten|tous droits r\xc3\xa9serv\xc3\xa9s|todos los derechos reservados"
)
#: A mark repeated at a word's end, as in shouted or decorated text.
DOUBLED_MARK = re.compile(rb"[!?#*$%&~=_]{2,}(?=\s|$)")
#: Separators of menus, breadcrumbs and table cells standing alone.
SEPARATOR = re.compile(rb"(?<!\S)(?:[|<>/*]|\xc2\xbb|\xc2\xb7|\xe2\x80\xa2)(?!\S)")
#: Marks that sentences and verse have and menu labels lack, of several scripts; brackets and the like stand in code.
SENTENCE_MARK = re.compile(r"[.,;:!?](?=\s|$)|…|。|、|，|！|？|；|।|؟|،|[=(){}\[\]<>]".encode())
#: A mark or number that begins an item of a list.
ITEM = re.compile(rb"\s*(?:[-+*0-9]|[A-Za-z][.)]\s|\xe2\x80[\x93\x94\xa2])")
MENU_LINES = 6
LABEL_WORDS = 4
LABEL_BYTES = 60
"""Bounds labels in scripts without spaces, where a line of prose is one word."""


def line_fault(line: bytes) -> str | None:
    """Why a lower-cased line fails: ``punctuation``, ``navigation``, ``boilerplate`` or None.

    Blank lines pass. A line fails on punctuation if over a quarter of its
    words end in doubled marks, and on navigation if it has a separator for
    every four words or fewer. Boilerplate phrases fail short lines only,
    since prose may quote them.
    """
    words = len(line.split())
    if not words:
        return None
    if 4 * len(DOUBLED_MARK.findall(line)) > words:
        return "punctuation"
    if 5 * len(SEPARATOR.findall(line)) > words:
        return "navigation"
    if words <= 25 and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def menu_lines(lines: list[bytes]) -> set[int]:
    """Numbers of the lines that belong to a menu with one label per line.

    A menu is a run of ``MENU_LINES`` or more short lines without a sentence
    mark or an item's number or bullet; blank lines do not end it. Headings
    stand between longer lines, and verse has longer lines or marks.
    """
    found, run = set(), []
    for number, line in enumerate([*lines, b"."]):
        words = len(line.split(None, LABEL_WORDS))
        if not words:
            continue
        if words <= LABEL_WORDS and len(line.strip()) <= LABEL_BYTES and not SENTENCE_MARK.search(line) and not ITEM.match(line):
            run.append(number)
            continue
        if len(run) >= MENU_LINES:
            found.update(run)
        run = []
    return found


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, w in enumerate(windows):
        if counts[w] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def quality(text: bytes, max_lost_share: float = MAX_LOST_SHARE) -> dict:
    """Counts, verdict and cleaned text of one document."""
    words, lines = text.split(), text.split(b"\n")
    earlier, clean, n_dup, lost = set(), [], 0, 0
    menu = menu_lines(lines)
    for number, line in enumerate(lines):
        if filled := line.split():
            n_dup += line in earlier
            earlier.add(line)
        if filled and (number in menu or line_fault(line.lower())):
            lost += sum(map(len, filled))
        else:
            clean.append(line)
    size = sum(map(len, words))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED_SHARE * len(words)
    return {
        "n_words": len(words),
        # UTF-8 continuation bytes are no code points of their own.
        "word_chars": size if text.isascii() else sum(len(w.decode()) for w in words),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": n_dup,
        "n_repeat_words": repeated,
        "base_failed": failed,
        "n_failed_lines": len(lines) - len(clean),
        "lost_share": lost / size if size else 0.0,
        "kept": not failed and lost <= max_lost_share * size,
        "clean_text": b"\n".join(clean),
    }


COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, n_failed_lines bigint, lost_share double, kept boolean"
)


def line_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost_share: float = MAX_LOST_SHARE, with_text: bool = True
) -> DataFrame:
    """Counts and verdict of every whole text, and with ``with_text`` the text without its failed lines.

    A document is kept if it has at least 50 words, at most half of them in
    repeated three-word windows, and loses at most ``max_lost_share`` of its
    characters with its failed lines. Null and blank texts have no words and
    are not kept. Each row is judged by itself, repeated rows too.
    """
    schema = f"doc_id bigint, {COLUMNS}" + ", clean_text string" * with_text
    names = [f.split()[0] for f in schema.split(", ")][1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            out = {n: [] for n in names}
            for text in batch.column(1).to_pylist():
                found = quality(text, max_lost_share)
                for n in names:
                    out[n].append(found[n].decode() if n == "clean_text" else found[n])
            yield out | {"doc_id": batch.column(0)}

    return map_batches(docs.select(F.col(id_col).cast("bigint"), utf8(text_col)), run, schema)
