"""Licence notices in texts, and how freely they let a text be used.

One Aho-Corasick automaton finds the phrases of notices and the tags in front of
licence expressions, such as ``SPDX-License-Identifier: MIT OR (GPL-2.0 WITH
Classpath-exception-2.0)``.  Expressions are evaluated with two stacks
(shunting-yard): ``with`` binds closest, then ``and``, then ``or``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cased words of notices, and the licence they stand for.
PHRASES = {
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "mit license": "mit",
    "bsd license": "bsd",
    "apache license": "apache",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
}
TAGS = ("spdx license identifier", "license expression")

#: How freely a text under each licence can be used, from 0 (not at all) to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "mit": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.6, "epl": 0.6,
    "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nd": 0.2, "cc-by-nc-nd": 0.1,
    "reserved": 0.0,
}
UNKNOWN = 0.5
WITH_EXCEPTION = 0.6

WORD = re.compile(b"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Turns all bytes that separate words into spaces, and A-Z into a-z.
WORDS_ONLY = bytes(b if WORD.match(bytes([b])) else 32 for b in bytes(range(256)).lower())
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
VERSION = re.compile(r"-\d.*|\+$")
BINDS = {"with": 3, "and": 2, "or": 1}

FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("notices", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("licence", pa.string())]))),
    ("expressions", pa.list_(pa.string())),
    ("licences", pa.list_(pa.string())),
    ("freedom", pa.float64()),
])
FOUND_DDL = ("struct<n_words:bigint,notices:array<struct<word:bigint,phrase:string,licence:string>>,"
             "expressions:array<string>,licences:array<string>,freedom:double>")


def freedom(licence: str) -> float:
    return FREEDOM.get(licence, UNKNOWN)


def evaluate(expression: str) -> tuple[str, set[str], float] | None:
    """Canonical text, licences and freedom of the expression that a line starts with.

    ``or`` leaves the choice of the freer side, ``and`` binds to the stricter one, and
    an exception makes a licence at least as free as a weak copyleft.  Reading stops
    where no expression can go on.  None if the part read is no whole one.
    """
    words: list[str] = []
    licences: set[str] = set()
    opened, closed = Counter(), Counter()
    values: list[tuple[int, int, float]] = []  # first word, last word, freedom
    waiting: list[str] = []

    def apply() -> None:
        (_, last, right), (first, _, left), operator = values.pop(), values.pop(), waiting.pop()
        opened[first] += 1
        closed[last] += 1
        free = max(left, WITH_EXCEPTION) if operator == "with" else (min if operator == "and" else max)(left, right)
        values.append((first, last, free))

    operand_next = True
    for match in TOKEN.finditer(expression):
        token = match[0]
        word = token.lower()
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and word not in BINDS and token != ")":
            name = VERSION.sub("", word)
            if not (waiting and waiting[-1] == "with"):
                licences.add(name)
            values.append((len(words), len(words), freedom(name)))
            words.append(token)
            operand_next = False
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand_next and word in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[word]:
                apply()
            waiting.append(word)
            words.append(word.upper())
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    text = " ".join("(" * opened[i] + word + ")" * closed[i] for i, word in enumerate(words))
    return text, licences, values[0][2]


class Scanner:
    """Finds notices and licence expressions in single texts."""

    def __init__(self, phrases: dict[str, str]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase, licence in [*phrases.items(), *[(tag, None) for tag in TAGS]]:
            self.automaton.add_word(f" {phrase} ", (phrase, phrase.count(" "), licence))
        self.automaton.make_automaton()

    def scan(self, text: str) -> dict:
        raw = text.encode()
        words = raw.translate(WORDS_ONLY).split()
        line = f" {b' '.join(words).decode()} "
        places = WORD.finditer(raw.lower())
        notices, results, seen, at, passed = [], [], 0, 0, 0
        for end, (phrase, spaces, licence) in self.automaton.iter(line):
            seen, at = seen + line.count(" ", at, end), end
            first = seen - 1 - spaces
            if licence:
                notices.append({"word": first, "phrase": phrase, "licence": licence})
                continue
            start = next(islice(places, seen - 1 - passed, None)).end()
            passed = seen
            stop = raw.find(b"\n", start)
            results.append(evaluate(raw[start:stop if stop >= 0 else None].decode()))
        results = [r for r in results if r]
        licences = {n["licence"] for n in notices}.union(*[r[1] for r in results])
        grades = [freedom(n["licence"]) for n in notices] + [r[2] for r in results]
        return {"n_words": len(words), "notices": notices, "expressions": [r[0] for r in results],
                "licences": sorted(licences), "freedom": min(grades, default=UNKNOWN)}


def with_licences(docs: DataFrame, text: str = "text", name: str = "licensing",
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Add what each text says about its licence, as one struct column ``name``.

    * ``n_words``: words, runs of letters, digits and characters outside ASCII
    * ``notices``: every place of a phrase, by the number of its first word (from 0)
    * ``expressions``: licence expressions behind a tag, fully parenthesised
    * ``licences``: sorted names from notices and expressions, without versions
    * ``freedom``: 0 to 1 by the strictest of them; 0.5 without any

    Null texts count as empty; a column of that name is replaced.
    """
    phrases = phrases or PHRASES

    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(phrases)
        for texts in batches:
            yield pa.array([scanner.scan(t.as_py() or "") for t in texts], FOUND)

    scanned.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(name, F.arrow_udf(scanned, FOUND_DDL)(F.col(text)))
