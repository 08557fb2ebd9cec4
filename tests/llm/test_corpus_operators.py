"""Every operator on small made-up rows, odd ones included: nulls, empty and long texts, ties, repeated rows, no rows."""

import base64
import os
import random
import re

import numpy as np
import pytest
from ordermill.llm import blocks, bpe, covertree, langid, mixing, neardup, packed, pii, quality, substrings, syncmers
from pyspark.sql import functions as F

DOCS = "doc_id bigint, text string, lang string, source string, size string"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source(i), "x") for i, t in enumerate(texts)], DOCS)


def words(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice("abcdefghij") + r.choice("klmnop") + str(r.randint(0, 99)) for _ in range(n))


def test_personal_data(spark):
    # Made-up addresses, numbers and keys.
    texts = ["é mail a.b@c.example.com, 10.0.0.1 or 999.1.1.1", "+1 (555) 010-9999, 4111 1111 1111 1111", None, "", "1" * 50_000]
    texts += [f'token = "{i:x}{"ab12" * 6}"' for i in range(20, 30)] + ["token = hunter-2 here", "clean text, version 2.0"]
    found = pii.find_pii(documents(spark, texts)).withColumns({"s": pii.span_text(F.col("spans")), "r": pii.redact(F.col("text"), F.col("spans"))})
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[0]["s"] == "email:7:24,ip:26:34"
    assert rows[0]["r"] == "é mail [EMAIL], [IP] or 999.1.1.1"
    assert rows[1]["s"] == "card:19:38,phone:0:17"
    assert rows[15]["s"] == "labelled:8:16"  # only its label gives it away
    assert all(rows[i]["s"] == "" for i in (2, 3, 4, 16)) and rows[2]["r"] is None


def labelled(spark, texts):
    """What only its label gives away, by document."""
    found = pii.find_pii(documents(spark, texts)).select("doc_id", "text", "spans").collect()
    return {r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "labelled"] for r in found}


def test_labelled_values_are_whole(spark):
    # Made-up numbers and names.
    texts = [f"phone: +1 (555) 010-{i}" for i in range(2000, 2020)]
    values = ["(555) 123-4567", "555 123 4567", "hunter", "José", '"Jane Doe"', "555 123 4567 10.0.0.1"]
    found = labelled(spark, texts + [f"phone: {v}. Thanks, 2 of us" for v in values])
    assert [found[20 + i] for i in range(5)] == [[v.strip('"')] for v in values[:5]]
    assert found[25] == ["555 123 4567"]
    assert not any(found[i] for i in range(20))


def test_rare_labels_count_in_a_large_corpus(spark):
    # Made-up addresses and a made-up password.
    many = [" ".join(f"host: 10.{i // 250}.{i % 250}.{j}" for j in range(50)) for i in range(1000)]
    few = [f"badge: u{i}@example.com" for i in range(4)]
    assert labelled(spark, [*many, *few, "badge: hunter"])[1004] == ["hunter"]


def test_labels_are_learned_from_discovered_values(spark):
    # Made-up addresses and badge numbers.
    texts = [f"contact: u{i}@example.com" for i in range(40)] + [f"contact: B-{i}" for i in range(5)]
    texts += [f"badge: B-{i}" for i in range(6)] + [f"colour: red{i}" for i in range(6)]
    found = labelled(spark, texts)
    assert found[50] == ["B-5"]  # no other label has it
    assert not any(found[i] for i in range(51, 57))


def test_quality(spark):
    r = random.Random(4)
    plain = words(0, 40).split()
    good = [" ".join(r.choice(plain) for _ in range(80)) for _ in range(60)]
    bad = [("WIN!! " + words(i, 1).upper() + "!! ") * 30 for i in range(60)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 4], "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    score = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()}
    assert min(score[i] for i in range(0, 60, 4)) > max(score[i] for i in range(60, 120, 4))
    assert score[120] == score[121]
    with pytest.raises(ValueError):
        quality.train(docs, labels.where("quality = 1"))
    nothing = quality.train(docs.limit(0), labels)
    assert {r["s"] for r in docs.select(quality.quality_score(nothing, F.col("text")).alias("s")).collect()} == {0.5}


def test_language(spark):
    rows = [(i, " ".join(["the hat thing", "der schein nicht"][i % 2] for _ in range(9)), ["en", "de"][i % 2]) for i in range(20)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", None), (92, "Nichts der", None)], "doc_id bigint, text string, lang string")
    profiles = langid.learn_profiles(docs)
    found = {r["doc_id"]: r for r in langid.with_language(docs, profiles).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und" and found[92]["lang_pred"] == "de"
    long = "ab c" * 400_000  # more than one piece
    whole, n = langid.ngram_counts(long)
    assert dict(zip(whole.tolist(), n.tolist(), strict=True))[ord("c")] == 400_000


def test_tokens(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(spark, path)
    with open(path, "rb") as f:
        assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(1)
    texts = ["".join(r.choice("abe thing\n sé漢😀'01.") for _ in range(r.randint(0, 50))) for _ in range(300)]
    texts += ["a" * 3000, " " * 99, "", None]
    codec = bpe.Codec(ranks)
    for row in bpe.with_tokens(documents(spark, texts), ranks).collect():
        text = row["text"] or ""
        assert row["token_ids"] == known.encode_ordinary(text) and row["n_tokens"] == len(row["token_ids"])
        assert "".join(codec.decode(np.array(row["token_ids"], np.int32))) == text


def test_vector_search(spark):
    r = np.random.default_rng(2)
    vectors = np.r_[r.normal(size=(700, 6)), np.ones((30, 6)), np.zeros((3, 6))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, []), (None, [1.0] * 6), (5, rows[5][1])]
    found = covertree.top_k(blocks.whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 64), F.col("vec_id") % 20 == 0, 7)
    best = {}
    for x in found.collect():
        best.setdefault(x["query_id"], {})[x["rank"]] = (x["vec_id"], x["score"])
    v = np.floor(vectors * 64).astype(int)
    for q in range(0, len(v), 20):
        ranked = sorted((-int(v[q] @ v[i]), i) for i in range(len(v)) if i != q)[:7]
        assert best[q] == {k + 1: (i, -s) for k, (s, i) in enumerate(ranked)}


def test_near_duplicates(spark):
    base = words(1, 100).split()
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:99], "new"]), words(2, 100), "one two", "One  two", "", None, " ".join(base[:50])]
    texts += [" ".join([*base[:i], "x", *base[i + 1 :]]) for i in range(3, 90, 9)]
    found = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(documents(spark, texts), 4, 80).collect()}
    assert found == {i: {1: 0, 2: 0, 5: 4}.get(i, 0 if i > 8 else i) for i in range(len(texts))}
    assert neardup.keep_one(documents(spark, texts)).count() == len(texts) - 3 - 10
    assert neardup.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    """Ids that repeat or are null: only rows with the same id and text are the same document."""
    one, two = words(1, 60), words(2, 60)
    rows = [(5, one), (5, two), (3, one.upper()), (7, two), (7, two), (None, words(3, 60)), (None, words(3, 60)), (8, words(4, 60)), (8, words(4, 60))]
    rows += [(9, None), (9, None), (None, "")]
    docs = spark.createDataFrame([(i, t, f"{i}", 1) for i, t in rows], "doc_id bigint, text string, _group string, kept int")
    kept = neardup.keep_one(docs)
    assert kept.columns == docs.columns
    expected = [(3, one.upper()), (5, two), (None, words(3, 60)), (8, words(4, 60)), (9, None), (9, None), (None, "")]
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(str, expected))
    assert neardup.keep_one(docs.limit(0)).count() == 0


def test_near_duplicates_at_the_threshold(spark, monkeypatch):
    """Copies about as like each other as a link needs: every link counts, also between blocks of one group."""
    monkeypatch.setattr(neardup, "CENTRES", 1)
    monkeypatch.setattr(neardup, "BLOCK", 16)
    r, base, texts = random.Random(7), words(1, 300).split(), []
    for _ in range(150):
        changed = set(r.sample(range(300), r.randint(4, 14)))
        texts.append(" ".join(f"x{r.random()}" if i in changed else w for i, w in enumerate(base)))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and expected[i] != expected[j]:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if e == high else e for e in expected]
    assert 10 < len(set(expected)) < 140
    found = {row["doc_id"]: row["component_id"] for row in neardup.near_duplicates(documents(spark, texts), 4, 80).collect()}
    assert found == dict(enumerate(expected))


def test_fingerprints(spark):
    texts = [words(1, 60), words(1, 60), words(2, 60), None, "", "one"]
    docs = syncmers.with_next_text(documents(spark, texts))
    docs = syncmers.with_anchors(syncmers.with_anchors(docs, "text", "a"), "next_text", "b")
    rows = sorted(docs.withColumn("near", syncmers.likeness(F.col("a"), F.col("b"))).collect())
    assert [r["next_text"] for r in rows] == [*texts[1:], texts[0]]
    assert rows[0]["a"] == rows[1]["a"] and [r["near"] for r in rows] == [1, 0, 0, 1, 0, 0]


def test_repeated_passages(spark):
    shared = words(5, 25)
    texts = [words(1, 30) + " " + shared, shared + " tail", "a " * 70, None, words(3, 19), words(3, 19), shared.upper(), " ".join(["b a"] * 30)]
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in substrings.without_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for j in range(len(w) - 19):
            key = tuple(w[j : j + 20])
            gone |= set(range(j, j + 20)) if key in seen else set()
            seen.add(key)
        assert found[i] == (len(w), len(gone))


def test_repeated_passages_are_dealt_by_corpus_size(spark, monkeypatch):
    used, original = [], substrings._shared_symbols
    monkeypatch.setattr(packed, "KEYS_PER_RANGE", 100)
    monkeypatch.setattr(substrings, "_shared_symbols", lambda *args: used.append(args[-1]) or original(*args))
    texts = [words(i % 29, 100) for i in range(30)]
    found = {r["doc_id"]: r["n_removed"] for r in substrings.without_repeats(documents(spark, texts)).collect()}
    assert used == [31]
    assert found == {i: 100 * (i == 29) for i in range(30)}


def test_mix(spark):
    texts = [words(i, 5 + i % 40) for i in range(900)] + [None, ""]
    docs = documents(spark, texts, lambda i: [None, "a", "b", "c"][min(i % 10, 3)])
    rows = mixing.mix(docs).collect()
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        x = by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])
        x[0] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    # a and b are small: they stop at three times their size, and c and the null source share the rest by weight 3 to 1.
    capped = 3 * (by_source["a"][2] + by_source["b"][2])
    assert by_source["a"][1] == 3 * by_source["a"][2] or capped > total / 2
    assert sum(x[1] for x in by_source.values()) == pytest.approx(total)
    assert all(taken == pytest.approx(target, rel=0.05) for taken, target, _ in by_source.values())
    assert mixing.mixed_documents(docs).count() == sum(r["copies"] for r in rows)
    named = docs.withColumns({"copies": F.col("doc_id") * 2, "_size": F.lit("own")})
    taken = mixing.mixed_documents(named)
    assert taken.columns == named.columns and taken.where("copies = doc_id * 2 and _size = 'own'").count() == sum(r["copies"] for r in rows)
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, rows))
