"""Near duplicates, repeated passages, line rules and mixing against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from spindle.llm import line_rules, mixing, near_texts, quality, repeats, tokenizer
from spindle.llm.words import each_text, fingerprints, window_names
from spindle.llm.tokenizer import default_ranks, encoder
from tests.llm.rows import ODD, corpus, prose


def test_fingerprints_follow_white_space_splitting():
    import pyarrow as pa

    texts = [None, b"", b" a bb\tccc\n", b"bb", b"\xc2\xa0 a", b"x" * 3_000_000 + b" a", b"a"]
    found = list(each_text(pa.array(texts)))
    assert [len(f) for f in found] == [len((t or b"").split()) for t in texts]
    names: dict[bytes, int] = {}
    for text, row in zip(texts, found, strict=True):
        for word, name in zip((text or b"").split(), row.tolist(), strict=True):
            assert names.setdefault(word, name) == name
    assert len(set(names.values())) == len(names)
    words = fingerprints(b"a b c d e f a b c d e f")
    assert [len(set(window_names(words, n).tolist())) for n in (1, 5, 6, 12, 13)] == [6, 6, 6, 1, 0]


def cut(texts: list[str | None], width: int = 13) -> list[tuple[list[bytes], int]]:
    first: dict[tuple, int] = {}
    result = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for j in range(len(words) - width + 1):
            if first.setdefault(tuple(words[j : j + width]), i) < i:
                gone[j : j + width] = [True] * width
        result.append(([w for w, g in zip(words, gone, strict=True) if not g], sum(gone)))
    return result


@pytest.mark.parametrize("letters", ["abcdefghij", "ab"])
def test_repeats_equal_brute_force(spark, letters):
    rng = random.Random(1)
    passages = [prose(rng, n, letters) for n in (13, 14, 20, 60)]
    texts = [*ODD]
    for _ in range(60):
        words = prose(rng, rng.randint(0, 80), letters)
        at = rng.randint(0, len(words))
        texts.append(" ".join(words[:at] + rng.choice(passages) + words[at:]))
    texts += [texts[20], "a b " * 30, "b a " * 30]
    rows = {r.doc_id: r for r in repeats.remove_repeats(corpus(spark, texts), layout="words").collect()}
    for i, (kept, gone) in enumerate(cut(texts)):
        assert (rows[i].text.encode().split(), rows[i].n_removed, rows[i].id) == (kept, gone, "x")


def test_repeats_keep_the_layout_and_odd_tables(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = corpus(spark, [passage, f"first  line\n{passage}\nlast\tline ", None])
    assert [r.text for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == [passage, "first  line\nlast\tline ", ""]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    twice = repeats.remove_repeats(docs.union(docs)).collect()
    assert len(twice) == 6 and sum(r.n_removed for r in twice) == 26
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, width=5)


def overlap(a: str, b: str) -> float:
    x, y = (Counter(zip(*(w[i:] for i in range(5)), strict=False)) for w in (a.split(), b.split()))
    return (x & y).total() / max((x | y).total(), 1)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    names = np.unique(rng.integers(0, 2**63, 300, dtype=np.uint64))
    a = rng.integers(1, 9, len(names))
    b = np.maximum(1, a + rng.integers(-2, 3, len(names)))
    made = near_texts.signatures(np.tile(names, 2), np.concatenate([a, b]), np.repeat([0, 1], len(names)), 2, 20_000)
    assert abs((made[0] == made[1]).mean() - near_texts.similarity((names, a), (names, b))) < 0.015


@pytest.mark.parametrize(("rounds", "block", "text_block"), [(3, 2000, 8 << 20), (1, 5, 3000)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, rounds, block, text_block):
    for name, value in (("ROUNDS", rounds), ("BLOCK", block), ("TEXT_BLOCK", text_block)):
        monkeypatch.setattr(near_texts, name, value)
    rng = random.Random(2)
    texts: list = [*ODD]
    for size in (2, 5, 40):
        base = prose(rng, 150)
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, 7)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [" ".join(prose(rng, 50)) for _ in range(30)]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(group)
        for i, a in enumerate(texts):
            for j in range(i):
                same = a == texts[j] and a and a.split()
                if group[i] != group[j] and (same or (a and texts[j] and overlap(a, texts[j]) >= 0.8)):
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        if group == before:
            break
    found = near_texts.near_duplicates(corpus(spark, texts)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(i, g, g == i) for i, g in enumerate(group)]
    assert near_texts.near_duplicates(corpus(spark, texts).limit(0)).count() == 0


def test_many_texts_compare_like_single_ones():
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))).encode() for _ in range(30)]
    single = [near_texts.shingles(fingerprints(text), 3) for text in texts]
    many = near_texts.Multisets(texts, 3)
    for a in range(len(texts)):
        others = np.array([b for b in range(len(texts)) if b != a])
        assert many.similarities(a, others).tolist() == [near_texts.similarity(single[a], single[b]) for b in others]


def test_line_rules_measure_and_find_boilerplate(spark):
    rng = random.Random(3)
    footer = "All  rights reserved by the 2024 owners of this small site"
    texts = [*ODD, *(" ".join(prose(rng, 40)) + "\n" + footer.replace("2024", str(2000 + i)) for i in range(120)), *[footer] * 5]
    docs = corpus(spark, texts).withColumn("source", __import__("pyspark").sql.functions.lit("h"))
    rows = {r.doc_id: r for r in line_rules.line_frequency(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(*(words[k:] for k in range(5)), strict=False))
        many = Counter(runs)
        covered = {j + k for j, run in enumerate(runs) if many[run] > 1 for k in range(5)}
        lines = text.split("\n")
        again = sum(1 for k, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:k])
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert all(rows[i].kept and rows[i].n_boilerplate == 11 for i in range(len(ODD), len(ODD) + 120))
    assert not any(rows[i].kept for i in range(len(texts) - 5, len(texts)))
    assert all(rows[i].text == texts[i].split("\n")[0] for i in range(len(ODD), len(ODD) + 120))
    assert all(rows[i].text == (text or "") for i, text in enumerate(ODD)) and rows[len(texts) - 1].text == ""
    nameless = line_rules.line_frequency(docs.union(docs.filter("doc_id = 50").withColumn("doc_id", __import__("pyspark").sql.functions.lit(None).cast("bigint"))))
    assert [r.text for r in nameless.filter("doc_id IS NULL").collect()] == [texts[50].split("\n")[0]]
    assert line_rules.line_frequency(docs.limit(0)).count() == 0


def test_cells_give_what_their_source_must():
    rng = np.random.default_rng(2)
    words, pull = rng.integers(0, 50, (200, 6)).astype(float), np.array([0.5, 3, 0.1, 0, 1, 1])
    words[0], words[1, :3], words[2] = 0, 0, [0, 0, 0, 9, 0, 0]
    goal = rng.uniform(0, 300, 200)
    rates = mixing.cell_rates(words, goal, pull, 0.3)
    usable = words[:, pull > 0].sum(1)
    assert np.allclose((words * rates).sum(1), np.minimum(goal, usable)) and rates.max() <= 1
    assert (rates[0] == [0.3, 0.3, 0.3, 0, 0.3, 0.3]).all()
    open_cells = (rates < 1) & (rates > 0)
    factors = np.where(open_cells, rates / np.maximum(pull, 1e-9), np.nan)[1:]
    assert np.nanmax(np.nanmax(factors, 1, initial=0) - np.nanmin(factors, 1, initial=1e9)) < 1e-9


def test_mixing_samples_by_its_probabilities(spark):
    rng = random.Random(4)
    docs = corpus(spark, [*ODD, *(" ".join(prose(rng, 30)) for _ in range(3000))])
    rows = mixing.mix_sources(docs, {"s1": 0.4}, {"en": 0.5}, n_topics=2).collect()
    assert len(rows) == 3009
    words = sum(r.words for r in rows if r.sampled)
    assert abs(sum(r.words for r in rows if r.sampled and r.source == "s1") / words - 0.4) < 0.05
    assert abs(sum(r.words for r in rows if r.sampled and r.lang == "en") / words - 0.5) < 0.05
    assert mixing.mix_sources(docs.limit(0), {"s1": 0.4}, {}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"s1": 1.4}, {})


def test_mixing_keeps_languages_without_a_target(spark):
    rng = random.Random(6)
    docs = corpus(spark, [" ".join(prose(rng, 30)) for _ in range(1200)])
    rows = mixing.mix_sources(docs, {}, {"en": 0.7, "fr": 0.3}, n_topics=2).collect()
    assert min(r.probability for r in rows) > 0
    words = sum(r.words for r in rows if r.sampled)
    assert abs(sum(r.words for r in rows if r.sampled and r.lang != "en") / words - 2 / 3) < 0.08
    only = mixing.mix_sources(docs.filter("lang IS NULL"), {}, {"en": 0.7, "fr": 0.3}, n_topics=2).collect()
    assert abs(sum(r.sampled for r in only) / len(only) - 0.5) < 0.1
    none = mixing.mix_sources(docs, {}, {"en": 0.0, "de": 0.5}, n_topics=2).collect()
    assert not any(r.sampled for r in none if r.lang == "en")


def test_mixing_meets_all_shares_with_thousands_of_sources(spark):
    rng = np.random.default_rng(9)
    sizes = np.maximum(1, rng.pareto(1, 3000) * 100).astype(int)
    cells = [(f"s{i}", lang, topic, int(n * part) + 1) for i, n in enumerate(sizes) for (lang, topic), part in zip([("en", 0), ("en", 1), (mixing.OTHERS, 0), (mixing.OTHERS, 1)], rng.dirichlet(np.ones(4)), strict=True)]
    table = spark.createDataFrame(cells, "s string, l string, topic int, words bigint")
    rates = {(r.s, r.l, r.topic): r.probability for r in mixing._chances(table, {"s7": 0.1}, {"en": 0.4}, 2, 0.2).collect()}
    taken = Counter()
    for s, lang, topic, n in cells:
        for key in (s, lang, topic):
            taken[key] += n * rates[s, lang, topic]
    total = taken["en"] + taken[mixing.OTHERS]
    size = Counter()
    for s, _, topic, n in cells:
        size[s] += n
        size[topic] += n
    names = size.keys() - {0, 1}
    pull = sum(size[s] ** 0.5 for s in names - {"s7"})
    goal = {s: 0.1 if s == "s7" else 0.9 * size[s] ** 0.5 / pull for s in names}
    low, high = 0.0, 1e12
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (low, scale) if sum(min(size[s], scale * goal[s]) for s in names) > total else (scale, high)
    assert abs(total / sum(n for *_, n in cells) - 0.2) < 1e-4 and max(rates.values()) <= 1
    assert abs(taken["en"] / total - 0.4) < 1e-4
    assert abs(taken[0] / total - size[0] ** 0.5 / (size[0] ** 0.5 + size[1] ** 0.5)) < 1e-4
    assert max(abs(taken[s] - min(scale * goal[s], size[s])) for s in names) < 1e-4 * total


def test_mixing_weighs_every_source(spark):
    rng = random.Random(7)
    sizes = {"big": 1600, "mid": 400, "low": 300, "tiny": 100}
    names = [name for name, n in sizes.items() for _ in range(n)]
    rows = [(i, " ".join(prose(rng, 30)), "en", name, 0) for i, name in enumerate(names)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"), {}, {"en": 1.0}, n_topics=1, keep=0.3).collect()
    taken = {name: sum(r.words * r.probability for r in found if r.source == name) for name in sizes}
    roots = {name: n**0.5 for name, n in sizes.items()}
    for name in sizes:
        assert abs(taken[name] / sum(taken.values()) - min(roots[name] / sum(roots.values()), 1)) < 0.03


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_mixing_counts_tokens(spark):
    texts = [*ODD, *["the same text"] * 300, *["x9" * 40] * 300]
    rows = mixing.mix_sources(corpus(spark, texts), {}, {"en": 0.5, "de": 0.25}, n_topics=2, ranks=default_ranks()).collect()
    count = encoder(default_ranks())
    assert all(r.tokens == len(count(texts[r.doc_id] or "")) // 4 for r in rows)
    taken = {lang: sum(r.tokens * r.probability for r in rows if r.lang == lang) for lang in ("en", "de", None)}
    assert abs(taken["en"] / sum(taken.values()) - 0.5) < 0.02


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_tokens_of_a_batch_are_counted_in_one_call(monkeypatch):
    import pyarrow as pa

    encode, calls = tokenizer._encode(default_ranks()), []
    monkeypatch.setattr(tokenizer, "_encode", lambda ranks: lambda text: calls.append(text) or encode(text))
    texts = [None, b"", b"word\xff end", *(f"word {i} and {i + 1}".encode() for i in range(1000))]
    found = mixing.token_counts(pa.array(texts, pa.binary()), default_ranks()).to_pylist()
    assert len(calls) < 5
    assert found == [len(encode((text or b"").decode("utf-8", "replace"))) for text in texts]


def test_topics_settle_over_all_profiles(spark):
    rng = np.random.default_rng(3)
    rows = np.abs(np.repeat(np.eye(2, mixing.SLOTS), [300, 700], 0) + rng.normal(0, 0.02, (1000, mixing.SLOTS)))
    whole = np.rint(rows * mixing.SCALE).astype(int)
    table = spark.createDataFrame([(p.tolist(),) for p in whole], "profile array<int>").repartition(5)
    found = mixing.settled(table, rows[[0, 999]])
    assert np.allclose(found, [whole[:300].mean(0) / mixing.SCALE, whole[300:].mean(0) / mixing.SCALE])


def test_site_record_decides_unclear_documents(spark):
    rng = random.Random(5)
    good = [" ".join(prose(rng, 60)) + "." for _ in range(200)]
    bad = [" ".join(w + "###" for w in prose(rng, 60)) for _ in range(200)]
    from pyspark.sql import functions as F

    docs = corpus(spark, [*good, *bad, *ODD]).withColumn("source", F.when(F.col("doc_id") < 200, "clean.example").otherwise("junk.example"))
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 400, 2)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in quality.site_quality(docs, labels).collect()}
    assert len(rows) == 409 and all(rows[i].kept == (i < 200) for i in range(1, 400, 2))
    assert rows[1].host_rate > 0.8 > 0.3 > rows[201].host_rate
    assert quality.site_quality(docs, labels.limit(0)).count() == 409
    assert quality.site_quality(docs.limit(0), labels).count() == 0
