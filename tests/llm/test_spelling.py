"""Spelling variants against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
from ordermill.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_acceptor_is_minimal():
    words = sorted(a + b for a in ("", "x", "yy") for b in ("ing", "ings", "ed"))
    states, opened = {}, [spelling.acceptor(words)]
    while opened:
        state = opened.pop()
        if id(state[1]) not in states:
            states[id(state[1])] = state
            opened += state[1].values()
    # A start, one state after x and yy and one between the y, and four for the common ends "ing", "ings" and "ed".
    rights = [frozenset(spelling.common_rests(s, s)) for s in states.values()]
    assert len(set(rights)) == len(rights)
    assert sorted(spelling.common_rests(spelling.acceptor(words), spelling.acceptor(words))) == words


def test_spelling_variants(spark):
    r = random.Random(6)
    stems = ["".join(r.choice("abé") for _ in range(r.randint(4, 8))) for _ in range(150)]
    texts = [" ".join(r.choice(stems[: r.randint(1, 150)]) for _ in range(60)) for _ in range(60)]
    texts += [None, "", "12 !?", "Aaaaa aaaaa AAAAA aaaaaa aaaaaa aaaaaa", "ÉCOLE École école École", "q" * 20_000 + " " + "q" * 20_000, "q" * 20_000, " ".join(["q" * 19_999] * 7)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n string")
    found = {x["word"]: x for x in spelling.spelling_variants(docs).collect()}
    small = str.maketrans(spelling.CAPITALS, spelling.SMALL)
    counts = Counter("".join(c if c.isalpha() else " " for c in " ".join(t for t in texts if t).translate(small)).split())
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {w: x["n"] for w, x in found.items()} == counts and "École".translate(small) in counts
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) < 2 and one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    assert {w: x["n_near"] for w, x in found.items()} == {w: len(x) for w, x in near.items()}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None
    assert {w: (x["form"], x["form_n"]) for w, x in found.items()} == {w: (f, counts.get(f)) for w, f in forms.items()}
    assert forms["q" * 20_000] == "q" * 19_999
    for w, x in found.items():
        while forms[w]:
            w = forms[w]
        assert x["root"] == w


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError, match="more frequent"):
        spelling.spelling_variants(spark.createDataFrame([], "text string"), factor=1)
