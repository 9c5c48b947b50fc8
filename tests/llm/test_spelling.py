"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vaxgrid.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> set[tuple]:
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit_apart(w, x)] for w in words}
    form = {}
    for word, n in words.items():
        best = min(((-words[x], x) for x in near[word]), default=(0, None))
        form[word] = best[1] if -best[0] >= 10 * n else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words.get(form[word])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé÷"])
def test_variants_equal_all_pairs(spark, letters):
    rng = random.Random(3)
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 10))) for _ in range(25)]
    texts: list[str | None] = [None, "", "  ", "short words only", "Ünderstand ÜNDERSTAND", "x" * 3000 + " " + "x" * 3001, "x" * 3000 + " " + "x" * 3001]
    for i, word in enumerate(base):
        at = rng.randrange(len(word))
        changed = [word[:at] + word[at + 1:] + "zz", word[:at] + rng.choice(letters) + word[at:], word[:at] + "Q" + word[at + 1:]]
        texts += [" ".join([word] * rng.choice([2, 30, 400]) + changed * rng.choice([1, 2, 20]))] * (1 + i % 2)
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = [tuple(r) for r in spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts)


def test_forms_are_followed_to_the_end(spark):
    chain = {"letters": 1, "lettersa": 12, "lettersab": 130, "lettersabc": 1400}
    docs = spark.createDataFrame([(" ".join([w] * 2 * n),) for w, n in chain.items()], "text string")
    assert {r.root for r in spelling.spelling_variants(docs).collect()} == {"lettersabc"}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
