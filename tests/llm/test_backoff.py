import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from ordermill.llm.backoff import KEPT, Discount, _token_rows, score_texts, vocabulary


def brute_force(rows, order):
    """The same model with dictionaries; returns what is expected for every id."""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    counts = [Counter() for _ in range(order)]

    def sequences(text):
        words = ["<s>"] * (order - 1) + [*split(text), None]
        return [tuple(words[i : i + order]) for i in range(len(words) - order + 1)]

    for _, text, held_out in rows:
        if not held_out:
            for s in sequences(text):
                for k in range(order):
                    counts[k][s[order - 1 - k :]] += 1
    n = sum(counts[0].values())
    discounts = [Discount.good_turing([sum(c == r for s, c in x.items() if s != (None,)) for r in range(1, 7)]) for x in counts]
    cut = lambda k, c: c * (discounts[k].factors[c - 1] if c <= 5 else KEPT)
    unknown = 1 - sum(cut(0, c) for c in counts[0].values()) / n
    after = defaultdict(dict)
    for x in counts[1:]:
        for s, c in x.items():
            after[s[:-1]][s[-1]] = c

    @cache
    def weight(h):
        left = 1 - sum(cut(len(h), c) for c in after[h].values()) / sum(after[h].values())
        return left / (1 - sum(prob(w, h[1:]) for w in after[h]))

    @cache
    def prob(w, h):
        if not h:
            return cut(0, counts[0][(w,)]) / n if (w,) in counts[0] else unknown
        if h not in after:
            return prob(w, h[1:])
        if w in after[h]:
            return cut(len(h), after[h][w]) / sum(after[h].values())
        return weight(h) * prob(w, h[1:])

    scores = {}
    for doc, text, _ in rows:
        found = sequences(text)
        own = [counts[0][s[-1:]] for s in found]
        base = sum(math.log10((c + 0.1) / (n + 0.1 * (len(counts[0]) + 1))) for c in own)
        scores[doc] = (len(own), sum(c > 0 for c in own), n, base, sum(math.log10(prob(s[-1], s[:-1])) for s in found))
    everything = [*(s[0] for s in counts[0]), "never seen"]
    assert all(math.isclose(sum(prob(w, h) for w in everything), 1, rel_tol=1e-9) for h in list(after))
    return scores


@pytest.mark.parametrize(("many", "order"), [(True, 3), (False, 3), (True, 2)])
def test_scores_match_brute_force(spark, many, order):
    # Made-up words; numbers spread so that some pairs are common and many are new.
    words = ["the", "The", "of", "a", "é", "x1"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(words[(i * j * j + j) % (7 + i % 39)] for j in range(i % 60)) for i in range(200 if many else 5)]
    rows = [(i, t, i % 5 == 0) for i, t in enumerate(texts)] + [(1000, None, False), (1001, "quite new words", True), (1002, " \t ", True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean"), order).collect()
    expected = brute_force(rows, order)
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == expected[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(expected[r["doc_id"]][3], abs=1e-6)
        assert r["score"] == pytest.approx(expected[r["doc_id"]][4], abs=1e-6)


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_frequent_words_are_split_and_rare_ones_joined(spark, order):
    # Made-up words: w0 and w1 fill several parts, and only the six most frequent words are known to every task.
    rows = [(i, " ".join(f"w{(i * j * j + j) % (2 + (i + j) % 30)}" for j in range(40)), i % 5 == 0) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")
    expected = brute_force(rows, order)
    for r in score_texts(docs, order, part_tokens=200, common=8).collect():
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == expected[r["doc_id"]][:3]
        assert (r["base_score"], r["score"]) == pytest.approx(expected[r["doc_id"]][3:], abs=1e-6)


def test_exchanges_take_few_bytes_a_token(spark):
    # Made-up text: 200,000 tokens, nearly all trigrams different.
    texts = spark.range(400).selectExpr("id doc_id", "array_join(transform(sequence(1, 499), i -> concat('w', xxhash64(id, i) % 300)), ' ') text", "id % 10 = 0 held_out")
    docs = texts.withColumn("_id", texts["doc_id"])
    _, known = vocabulary(docs, 1 << 20, 1 << 19)
    sent = _token_rows(docs, spark.sparkContext.broadcast(known), 3)
    size = sent.selectExpr("sum(length(words) + length(doc) + length(times) + length(n) + length(kind))").first()[0]
    assert size < 8 * 400 * 500


def test_no_rows(spark):
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string, held_out boolean")).count() == 0
