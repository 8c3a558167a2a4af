"""Collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from reviewlake.llm import collocations as mining
from reviewlake.llm.tables import Workspace

LEAST = 12


def plainly(rows):
    """All phrases counted in a dictionary, and scored with exact integers."""
    counts = {}
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            count[""] += len(words)
            count.update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        n, kept = count[""], {p: a for p, a in count.items() if " " in p and a >= LEAST}
        scored = []
        for phrase, a in kept.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and b >= a for other, b in kept.items()):
                continue
            words = phrase.split(" ")
            parts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            scored.append((-score, -a, phrase.encode(), left, right))
        found += [(lang, i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[: mining.BEST], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["New", "york", "Été", "of", "the", "the", "a\x00b", "x y", "İ", "-", "to", "be"]
    gaps = [" "] * 20 + ["  ", "\t", ". ", ",", "\n", "?!", "\x0b"]
    made = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    rows = [(text, rng.choice(["en", "en", "de", None])) for text in made]
    return rows + [("in a nut shell all at once", "en")] * 30 + [(None, "en"), ("", None), ("...", "fr"), ("the " * 30_000, "en")]


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, i, None) for i, r in enumerate(rows)], "text string, lang string, key int, phrase string").repartition(3)
    return mining.collocations(mining.frequent_phrases(Workspace(spark, "test"), df, LEAST, **options))


def test_equals_plain_counting(spark, rows):
    expected = plainly(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, mined(spark, rows).collect())) == expected


def test_clashing_fingerprints_and_small_pieces_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "BEST", 40)
    some = rows[:-1]
    assert sorted(map(tuple, mined(spark, some, bits=11, piece=300).collect())) == plainly(some)


def test_large_counts_are_exact(spark):
    counts = {"": 7 * 10**14 + 1, "a": 3 * 10**12, "b": 2 * 10**12 + 7, "a b": 10**12 + 3}
    frequent = spark.createDataFrame([("en", phrase, n) for phrase, n in counts.items()], "lang string, phrase string, n long")
    score = 1000 * counts["a b"] * counts[""] // (counts["a"] * counts["b"])
    assert list(map(tuple, mining.collocations(frequent).collect())) == [("en", 1, "a b", *(counts[p] for p in ("a b", "a", "b", "")), score)]


def test_no_texts_and_no_frequent_phrases(spark):
    assert mined(spark, []).count() == 0
    assert mined(spark, [("one. two", "en")]).count() == 0
