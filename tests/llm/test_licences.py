"""Licence notices against a plain search, and expressions against Python's own operators."""

import random
import re

from vitalframe.llm import licences

SCANNER = licences.Scanner(licences.PHRASES)


def plain_notices(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), sorted((i, p) for p in licences.PHRASES for i in range(len(words))
                              if words[i:i + len(p.split())] == p.split())


def test_notices_match_a_plain_search():
    rng = random.Random(4)
    parts = [*licences.PHRASES, "cc", "by", "general", "public", "license", "rights", "é×", "\n", "MIT", "x" * 2000]
    texts = [rng.choice([" ", "-", " \n* ", "_"]).join(
        rng.choice([str.upper, str.title, str])(rng.choice(parts)) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    for text in [*texts, "", "cc by", "cc by cc by", "accc by", "cc byé"]:
        found = SCANNER.scan(text)
        assert (found["n_words"], sorted((n["word"], n["phrase"]) for n in found["notices"])) == plain_notices(text)


class Free(float):
    """``&`` takes the stricter of two licences and ``|`` the freer one."""

    def __and__(self, other):
        return Free(min(self, other))

    def __or__(self, other):
        return Free(max(self, other))


def test_expressions_follow_the_binding_of_their_operators():
    rng = random.Random(5)
    names = {n: Free(f) for n, f in licences.FREEDOM.items() if n.isalpha()}

    def made_up(depth):
        if not depth:
            return rng.choice(list(names))
        text = f"{made_up(rng.randrange(depth))} {rng.choice(['and', 'OR', 'And'])} {made_up(rng.randrange(depth))}"
        return f"({text})" if rng.random() < 0.4 else text

    for _ in range(300):
        text = made_up(rng.randint(0, 5))
        plain = text.lower().replace("and", "&").replace("or", "|")
        canonical, found, free = licences.evaluate(text)
        assert free == eval(plain, {}, names) == licences.evaluate(canonical)[2]
        assert found == set(re.findall("[a-z]+", text.lower())) - {"and", "or"}


def test_expressions_of_files():
    def result(text):
        found = SCANNER.scan(text)
        return found["expressions"], found["licences"], found["freedom"]

    assert result("/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR MIT */\nCode MIT") == (
        ["((GPL-2.0-only WITH Classpath-exception-2.0) OR MIT)"], ["gpl", "mit"], 0.9)
    assert result("License-Expression: (GPL-3.0+\nspdx license identifier Apache-2.0 and Unheard-1.0") == (
        ["(Apache-2.0 AND Unheard-1.0)"], ["apache", "unheard"], 0.5)
    assert result("spdx-license-identifier:") == ([], [], 0.5)
    assert licences.evaluate("MIT or " * 50_000 + "GPL")[2] == 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "All rights\nreserved", 5)], "doc_id int, text string, licensing int")
    got = {r.doc_id: r.licensing for r in licences.with_licences(docs).collect()}
    assert got[1] == got[2] and got[1].n_words == 0 and got[1].licences == []
    assert got[3].licences == ["reserved"] and got[3].freedom == 0
    assert licences.with_licences(docs.limit(0)).count() == 0
