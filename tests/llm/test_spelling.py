"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stayflow.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words: list[str | None], least: int, times: int) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least).items() if c >= 2}
    found = {}
    for w in n:
        others = [o for o in n if near(w, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        found[w] = (best if best is not None and n[best] >= times * n[w] else None, len(others))
    rows = {}
    for w, (form, count) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        rows[w] = (form, root, n[w], count, n[form] if form else None)
    return rows


def made_words(seed: int) -> list[str | None]:
    """Random words over few letters, with misspelt ones that are ever rarer."""
    draw = random.Random(seed)
    words: list[str | None] = [None, "", "ab"]
    for _ in range(60):
        word, n = "".join(draw.choices("abcé÷日", k=draw.randint(4, 8))), 400
        while n >= 2:
            words += [word] * draw.randint(n // 2, n)
            at, n = draw.randrange(len(word)), n // draw.choice([3, 12])
            word = word[:at] + draw.choice(["", "a", "zé", word[at] + "b"]) + word[at + 1 :]
    return words


@pytest.mark.parametrize("tile", [2, 2048])
def test_variants_equal_a_full_comparison(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    words = made_words(tile)
    rows = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(rows, least_length=4, times=3).collect()}
    assert found == brute_force(words, 4, 3)
    assert any(form and root != form for form, root, *_ in found.values())


def test_very_long_words_and_empty_tables(spark):
    long = "x" * 200_000
    rows = spark.createDataFrame([(w,) for w in [long] * 20 + [long + "y"] * 2], "word string")
    found = {len(r.word): (len(r.form or ""), r.n_near) for r in spelling.group_variants(rows).collect()}
    assert found == {200_000: (0, 1), 200_001: (200_000, 1)}
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    text = "Über-Größe 12 ABCdÉf\nxyz"
    runs = spark.createDataFrame([(text,), (None,)], "text string").select(spelling.letter_runs("text", 3)).collect()
    assert [r[0] for r in runs] == [["Über", "größe", "abcdÉf", "xyz"], None]
