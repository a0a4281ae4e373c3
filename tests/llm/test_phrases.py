"""Phrase mining against a plain count of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from queuecast.llm import phrases

UPPER = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}


def _plain(rows, top, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    found = []
    for lang, of in counts.items():
        n = sum(count for phrase, count in of.items() if len(phrase) == 1)
        kept = {phrase: a for phrase, a in of.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[i:i + size] for phrase, b in kept.items() for size in range(2, len(phrase))
                  for i in range(len(phrase) - size + 1) if b >= of[phrase[i:i + size]]}
        scored = []
        for phrase, a in kept.items():
            if phrase not in inside:
                score, _, left, right = min((1000 * a * n // (of[phrase[:k]] * of[phrase[k:]]), k,
                                             of[phrase[:k]], of[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def _rows():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "Th", "th", "a b", "日本", "x-y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    passage = "Rare ones stand, together here every single time it seems"
    rows = []
    for i in range(400):
        text = "".join(word + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n"])
                       for word in rng.choices(words, weights, k=rng.choice([3, 60])))
        rows.append((rng.choice(["en", "en", "de"]), text + (passage if i % 9 == 0 else "")))
    return rows + [("en", None), (None, "a b. a b"), (None, "a b"), (None, "a a a a a a"), ("fr", ""), ("fr", None)]


@pytest.mark.parametrize("top, least, first_words", [(15, 5, 1), (40, 3, 8), (5000, 2, 8), (3, 2, 1)])
def test_phrases_equal_a_plain_count(spark, top, least, first_words):
    # One column is named like a result.
    rows = _rows()
    documents = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, score int")
    found = phrases.collocations(documents.repartition(6), top=top, least=least, first_words=first_words, growth=2)
    assert sorted(map(tuple, found.collect())) == _plain(rows, top, least)


def test_long_texts_are_split_and_counted_whole(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 50)
    rows = [("en", " ".join(text for _, text in _rows() if text))]
    counted = phrases._Language(b"en", None, None)
    counted.add(rows[0][1].encode())
    expected = Counter(re.findall(r"[^ \t.,;:!?\n-\r]+", rows[0][1].translate(UPPER)))
    found = dict(counted.counted_words())
    assert found.pop(None) == sum(expected.values()) and found == expected


def test_no_texts_give_no_phrases(spark):
    documents = spark.createDataFrame([("en", None)], "lang string, text string")
    assert phrases.collocations(documents).isEmpty()
    assert phrases.collocations(documents.limit(0)).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 123_456_789_012, 9_876_543_210_987_654, 234_567_890_123, 345_678_901_234
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(phrases.floor_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)
