"""Toxicity, page text, vectors, packing and shards: gradients, held-out accuracy and round trips."""

from __future__ import annotations

import glob
import os
import random
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spindle.llm import gru, near_vectors, packing, pages, shards, tokenizer, toxicity
from spindle.llm.shared import stage
from spindle.llm.tokenizer import default_ranks, encoder
from tests.llm.rows import ODD, corpus, prose

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(float) for k, v in gru.start(3).items()}
    x, real, slope = rng.standard_normal((4, 6, 3)), np.ones((4, 6), bool), rng.standard_normal(4)
    real[0, 4:] = False
    found = gru.gradients(net, x, gru.run(net, x, real, keep=True), slope)
    for name, values in net.items():
        at = tuple(0 for _ in values.shape)
        old, sides = values[at], []
        for step in (1e-3, -1e-3):
            values[at] = old + step
            sides.append(gru.run(net, x, real) @ slope)
        values[at] = old
        assert abs((sides[0] - sides[1]) / 2e-3 - found[name][at]) < 1e-3


def test_training_holds_one_batch_at_a_time():
    texts, labels = list(np.random.default_rng(0).standard_normal((24, 4000, 3)).astype(np.float32)), np.arange(24) % 2

    def most(batch: int) -> int:
        tracemalloc.start()
        gru.fit(texts[: 3 * batch], labels[: 3 * batch], 32, passes=1, batch=batch)
        try:
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    # Per window and word, both ways: two gates, the new state and its past, 8 floats each, then states and their slopes.
    windows = 8 * len(gru.windows(4000, 32)[0])
    assert most(8) < windows * 32 * 4 * (2 * 4 * 8 + 6 * 16)


def test_windows_cover_every_word():
    for n in (1, 31, 32, 33, 100, 1000):
        at, real = gru.windows(n, 32)
        assert set(at[real].tolist()) == set(range(n))


def test_labelled_texts_stay_off_the_driver(spark, monkeypatch):
    docs = corpus(spark, [f"{word} words of text {i}" for i in range(40) for word in ("good", "vileword")])  # a made-up insult
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, toxic int")
    monkeypatch.setattr(toxicity.Model, "fit", None)
    good, bad = toxicity.train(docs, labels)([b"good words", b"vileword words"])
    assert good < bad


def test_toxic_words_are_found_anywhere_in_held_out_texts(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(900):
        words = prose(rng, rng.choice([20, 60, 400]))
        if i % 3 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["vileword", "nastyterm", "zz" + rng.choice(words)])  # made-up insults
        texts.append(" ".join(words))
        labels.append((i, int(i % 3 == 0)))
    docs = corpus(spark, [*texts, *ODD])
    model = toxicity.train(docs, spark.createDataFrame(labels[:600], "doc_id bigint, toxic int"))
    rows = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    right = sum(rows[i].predicted == y for i, y in labels[600:])
    assert right >= 285 and len(rows) == 900 + len(ODD)
    assert all(rows[900 + i].score == 0 for i in range(3))
    assert toxicity.train(docs, spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.score(docs.limit(0), model).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="has-sidebar">
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad">Buy</div><div class="cookie notice">Accept</div>
<{tag} class="post-{n}"><h1>Title &amp; more</h1><p>One&nbsp;<b>two<br>three   four five six seven<p>Second &#233; block {n}</{tag}>
<div id="comments"><p>I disagree with all of this, at great length and with many words</p></div><form>Name</form><!-- <p>x</p> --><footer>(c)</footer></body></html>"""


def test_pages_give_their_article(spark):
    rows = [(i, f"http://h{i % 2}.example/p?{i}", PAGE.format(tag="article" if i % 2 else "div", n=i), "x") for i in range(20)]
    rows += [(20, None, None, "x"), (21, "bad", "", "x"), (22, "http://h0.example/", "plain <text", "x"), (23, "http://h0.example/", "<div>" * 3000 + "deep", "x")]
    found = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string, host string")).collect()}
    for i in range(20):
        assert found[i].text == f"Title & more\n\nOne two three four five six seven\n\nSecond é block {i}"
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (20, 21, 22, 23)] == ["", "", "plain <text", "deep"]


def texts_of(spark, bodies: list[str]) -> list[str]:
    """Main texts of pages on a host each."""
    rows = [(i, f"http://h{i}.example/", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    return [r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()]


def test_pages_keep_all_parts_of_an_article(spark):
    long = "One two three four. " * 20
    part = f"<h2>Part</h2><p>{long}</p>"
    start, end = "<h1>Title</h1><p>Intro</p>", "<blockquote>Quote</blockquote>"
    parts = [
        f"<section>{part}</section>" * 4,
        f"<table>{f'<tr><td>{long}</td><td>2</td></tr>' * 9}</table>",
        f"<ul>{f'<li>{long}</li>' * 9}</ul>",
        f"<blockquote>{long}</blockquote>" * 3,
    ]
    bodies = [f"<div>Site</div>{a}{start}{middle}{end}{b}<div>Imprint</div>" for middle in parts for a, b in (("<article>", "</article>"), ("<main>", "</main>"), ("<div class='post'>", "</div>"))]
    for text in texts_of(spark, bodies):
        assert text.startswith("Title\n\nIntro\n\n") and text.endswith("Quote")
        assert text.count("One two") >= 60


def test_marked_containers_around_an_article_are_read(spark):
    text = "<p>" + "One two three four. " * 20 + "</p>"
    aside = "<div class='sidebar'>Other pages</div>"
    bodies = [
        f"<div class='layout with-sidebar'><article>{text}</article>{aside}</div>",
        f"<div class='elementor-widget-container'>{text}</div>{aside}",
        "".join(f"<div class='part-{c}'><div class='elementor-widget-container'>{text}</div></div>" for c in "abc") + aside,
        f"<form>{text}{aside}</form>",
        f"<article>{text}</article><div class='comments'>{text}<p>More</p></div>",
    ]
    assert [t.count("One") for t in texts_of(spark, bodies)] == [20, 20, 60, 20, 20]
    assert not any("Other" in t for t in texts_of(spark, bodies))


def test_broken_or_unusual_tags_lose_no_text(spark):
    text = "<p>" + "One two three four. " * 20 + "</p>"
    menu = "<ul>" + "<li><a href='/x'>Menu entry</a></li>" * 9 + "</ul>"
    cases = {
        f"{menu}<div><a name='t'>{text}{text}</div>": 40,
        f"{menu}<div><a href='#t'>Top{text}{text}<a href='#u'>up</a></div>": 40,
        f"<article>{text}<button>Go{text}{text}</article>": 60,
        f"<article>{text}<button>Go{text}<button>Share</button>{text}</article>": 60,
        f"<article>{text}<section id='related-work'><h2>Related work</h2>{text}</section>{text}</article>": 60,
        f"<article>{text}<section id='related-posts'>{text}</section>{text}</article>": 40,
        f"<article>{text}<p title='a > b' class=\"x>Quote{text}</p></article>": 40,
        f"<article>{text}</article><!-- {text} > {text}": 20,
    }
    assert [t.count("One") for t in texts_of(spark, list(cases))] == list(cases.values())
    formula = "<article><header class='entry-header'><h1>Title</h1></header><p>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math>, stop.</p></article><header>Site</header>"
    assert texts_of(spark, [formula]) == ["Title\n\nIf x=2, stop."]


@pytest.mark.parametrize("part", ['<a "', "<p class='x\">", "<div>", "<div>x", "<button>x", "<a href=x>y", "<!--", "<article>x", '<p id="'])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    def seconds(size: int) -> float:
        start = time.process_time()
        pages.text_in(pages.blocks(part * (size // len(part))), None)
        return time.process_time() - start

    # A quadratic scan takes minutes.
    assert seconds(1 << 20) < 10


def test_page_tables_may_be_empty_or_repeat_rows(spark):
    schema = "page_id int, url string, html string"
    assert pages.main_text(spark.createDataFrame([], schema)).count() == 0
    row = (1, "http://h.example/", "<article><p>One</p></article>")
    found = pages.main_text(spark.createDataFrame([row, row, (None, None, row[2])], schema)).collect()
    assert [r.text for r in found] == ["One"] * 3


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    vectors = [centres[i % 12] + rng.standard_normal(24) * [0, 0.05, 0.12, 0.3][i % 4] for i in range(400)]
    vectors += [vectors[0], vectors[0], vectors[1] * 3]
    rows = [(i, [float(x) for x in np.float32(v)], i % 12 % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(table, block=40).collect()}
    units = np.array([r[1] for r in rows[:403]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:403]])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(403)
    for _ in range(403):
        group = np.minimum(group, np.where(linked, group, 403).min(1))
    assert linked.sum() > 1000
    assert [found[i].n_links for i in range(403)] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(403)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 1000) and len(found) == len(rows)
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


@needs_tokenizer
def test_ids_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = encoder(default_ranks())
    rng = random.Random(7)
    texts = [t for t in ODD if t] + ["a<|endoftext|> b", " it's  12 \n\n x　 y\x1c z ", "  ", "\n a"]
    texts += ["".join(rng.choices("ab1 '\n\té. \x85\x1f", k=40)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(packed(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_each_distinct_piece_of_a_batch_is_encoded_once(monkeypatch):
    encode, read = tokenizer._encode(default_ranks()), []
    monkeypatch.setattr(tokenizer, "_encode", lambda ranks: lambda text: read.append(len(text)) or encode(text))
    rng = random.Random(8)
    texts = [*ODD, "a<|endoftext|> b", *("".join(rng.choices(["a", "b's", " ", " ", "\n", "\x85", "7"], k=12)) for _ in range(500))]
    ids, starts = tokenizer.encoded(pa.array(texts, pa.string()), default_ranks())
    for text, a, b in zip(texts, starts, starts[1:], strict=False):
        assert ids[a:b].tolist() == encode(text or "").tolist()
    read.clear()
    assert len(tokenizer.encoded(pa.array(["some words again and again " * 50] * 200), default_ranks())[0])
    assert sum(read) < 10_000


@needs_tokenizer
def test_packing_loses_nothing_and_pads_little(spark):
    rng = random.Random(8)
    texts = [*ODD, *(" ".join(prose(rng, rng.randint(0, 900))) for _ in range(200))]
    docs = corpus(spark, texts).repartition(3)
    parts, sequences, packed = defaultdict(list), defaultdict(list), encoder(default_ranks())
    for r in packing.pack(docs, default_ranks()).collect():
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(parts[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == packed(text or "") + b"\0\0\0\0"
        assert all(a.start + a.length == b.start for a, b in zip(pieces, pieces[1:], strict=False))
    padding = tokens = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        n = sum(r.length for r in pieces)
        tokens += n
        padding += 1024 - n if n & (n - 1) else 0
        assert n <= 1024
    assert padding < 0.01 * tokens
    assert packing.pack(docs.limit(0), default_ranks()).count() == 0


def test_permutation_is_one_to_one_and_keyed():
    for n in (1, 2, 3, 17, 1000):
        slots = shards.permuted(np.arange(n), n, key=5)
        assert sorted(slots.tolist()) == list(range(n))
    assert (shards.permuted(np.arange(1000), 1000, 5) != shards.permuted(np.arange(1000), 1000, 6)).any()


@needs_tokenizer
def test_shards_are_read_by_slot(spark, tmp_dir):
    rng = random.Random(9)
    docs = corpus(spark, [*ODD, *(" ".join(prose(rng, 300)) for _ in range(60))])
    ordered = shards.training_order(docs, default_ranks(), size=64, per_shard=50)
    shards.write_shards(ordered, f"{tmp_dir}/out")
    rows = {r.slot: bytes(r.ids) for r in ordered.collect()}
    assert sorted(rows) == list(range(len(rows)))
    for slot, ids in rows.items():
        (file,) = glob.glob(f"{tmp_dir}/out/shard={slot // 50}/part-*")
        with open(file, "rb") as f:
            f.seek(slot % 50 * 129)
            assert f.read(129) == ids + b"\n"
    assert shards.training_order(docs.limit(0), default_ranks()).count() == 0


def shuffled_bytes(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(file.length() for file in (files.apply(i) for i in range(files.size())) if file.getName().startswith("shuffle_"))


def all_freed(spark, before: int) -> bool:
    for _ in range(50):
        if shuffled_bytes(spark) <= before:
            return True
        time.sleep(0.2)
    return False


def test_written_steps_leave_no_shuffle_files(spark):
    before = shuffled_bytes(spark)
    stage(spark.range(200_000).repartition(4, "id"), "numbers")
    assert all_freed(spark, before)


def test_shards_are_shuffled_in_parts(spark, tmp_dir, monkeypatch):
    rows = spark.range(4000).selectExpr("id AS slot", "id div 100 AS shard", "cast(repeat('x', 200) AS binary) AS ids")
    parts, repartition = [], type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda self, *by: parts.append(self.count()) or repartition(self, *by))
    before = shuffled_bytes(spark)
    shards.write_shards(rows, f"{tmp_dir}/out")
    assert sum(parts) == 4000 and max(parts) <= 1000
    assert all_freed(spark, before)
    assert len(glob.glob(f"{tmp_dir}/out/shard=*/part-*")) == 40


@needs_tokenizer
def test_ids_that_do_not_fit_fail_the_job(spark):
    with pytest.raises(Exception, match="doesn't fit the 16 bits"):
        shards.training_order(corpus(spark, ["a text"]), default_ranks(), end=70_000)
