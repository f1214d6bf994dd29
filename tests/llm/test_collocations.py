"""Phrases against a plain count of all phrases, with exact scores, ties and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from orderlens.llm import collocations as co


def plain_collocations(docs: list[tuple[str | None, str | None]], least: int, most_words: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found = counts.setdefault("und" if lang is None else lang, Counter())
            for size in range(1, most_words + 1):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        frequent = {p: c for p, c in found.items() if c >= least and len(p) > 1}
        covered = {p[i : i + size] for p, c in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if found[p[i : i + size]] == c}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(rows)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(co, "BLOCK_WORDS", 500)
    monkeypatch.setattr(co, "RANKED", 16)
    monkeypatch.setattr(co, "TILE", 4)
    # Texts made up for the test.
    rng = np.random.default_rng(6)
    words = ["The", "of", "New", "York", "São", "é", "\x00", "a", "b", "de", "en", "on\x85e"]
    docs = []
    for i in range(400):
        chosen = rng.choice(words, rng.integers(0, 40), p=np.array([9, 8, 7, 6, 5, 4, 3, 2, 2, 2, 1, 1]) / 50)
        marks = rng.choice([" ", "\t ", ". ", "\n", ",", "!"], len(chosen), p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05])
        phrase = " new york city of Light " if i % 3 else "york city"
        docs.append((["en", None, "", "de"][i % 4], "".join(f"{w}{m}" for w, m in zip(chosen, marks)) + phrase + "a a a a a a"))
    docs += [("en", None), ("en", ""), (None, " \n.,"), ("zz", "once")]
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in docs], "lang string, text string, n int, word string")
    for least, most in ((5, 2000), (30, 7)):
        expected = plain_collocations(docs, least, 5, most)
        assert sorted(map(tuple, co.collocations(table, least=least, most=most).collect())) == expected


def test_tiles_equal_a_plain_count(monkeypatch):
    monkeypatch.setattr(co, "RANKED", 64)
    monkeypatch.setattr(co, "TILE", 16)
    rng = np.random.default_rng(8)
    left, right = (np.minimum(rng.geometric(0.1, 3000) - 1, 63) for _ in range(2))
    found = {(a, b): n for a, b, n in zip(*(x.tolist() for x in co.count_tiles(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_no_phrase_is_frequent(spark):
    table = spark.createDataFrame([("a", "x y " * 60)], "lang string, text string")
    assert co.collocations(table).count() == 0 and co.collocations(table.limit(0)).count() == 0
