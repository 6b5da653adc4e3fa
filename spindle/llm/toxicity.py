"""Toxicity of whole texts: a recurrent network over character and word evidence.

Each word enters the network with what it says by itself (how much more often it occurs in toxic
than in other labelled texts) and with what its character sequences say (their mean and their
strongest), which also covers words never seen before. The network reads every window of every text in
both directions; a text is as toxic as its worst window.
"""

from __future__ import annotations

import pickle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm import gru
from spindle.llm.shared import stage
from spindle.llm.words import SPACE, mix, name_words, word_starts

WIDTH = 32
GRAMS = (3, 4, 5, 6)
WORD_SLOTS = 1 << 17
GRAM_SLOTS = 1 << 18
# Occurrences that a word or character sequence must outweigh to count as evidence.
CAUTION = 2.0
SLAB = 2048
# Texts that are read together: about as many bytes, and one text at least.
TEXTS_AT_ONCE = 1 << 20


class Words:
    """The distinct words of some texts, in lower case, and each text as their numbers."""

    def __init__(self, texts: list[bytes | None]):
        lower = [(t or b"").lower() for t in texts]
        # A space around every text gives its first and last words an edge like all others.
        self.data = np.frombuffer(b" " + b" ".join(lower) + b" ", np.uint8)
        starts = word_starts(self.data, np.zeros(1, np.int64))
        self.names, first, numbers = np.unique(name_words(self.data, starts), return_index=True, return_inverse=True)
        self.starts = starts[first]
        cuts = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in lower)]))
        self.texts = [numbers[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the character sequences of each distinct word, edges included, and the word of each."""
        gaps = np.append(np.flatnonzero(SPACE[self.data]), len(self.data))
        sizes = gaps[np.searchsorted(gaps, self.starts)] - self.starts + 2
        owner = np.repeat(np.arange(len(sizes)), sizes)
        begins = np.cumsum(sizes) - sizes
        at = np.arange(len(owner)) + np.repeat(self.starts - 1 - begins, sizes)
        stream = np.where(SPACE[self.data[at]], 32, self.data[at]).astype(np.uint64) if len(at) else np.empty(0, np.uint64)
        slots, owners, name = [], [], np.zeros(len(stream), np.uint64)
        for n in range(1, min(max(GRAMS), len(stream)) + 1):
            name = name[: len(stream) - n + 1] * np.uint64(257) + stream[n - 1 :] + np.uint64(1)
            if n in GRAMS:
                inside = owner[: len(name)] == owner[n - 1 :]
                slots.append((mix(name[inside]) % np.uint64(GRAM_SLOTS)).astype(np.int64))
                owners.append(owner[: len(name)][inside])
        return np.concatenate([*slots, np.empty(0, np.int64)]), np.concatenate([*owners, np.empty(0, np.int64)])


class Evidence:
    """Log-odds of words and character sequences from labelled texts, each counted once per text."""

    def __init__(self, texts: list[bytes], labels: np.ndarray):
        self.texts = np.array([(labels == 0).sum(), (labels == 1).sum()], float)
        words, grams = np.zeros((2, WORD_SLOTS)), np.zeros((2, GRAM_SLOTS))
        for text, label in zip(texts, labels, strict=True):
            seen = Words([text])
            words[label, np.unique(self.slots(seen))] += 1
            grams[label, np.unique(seen.grams()[0])] += 1
        self.tables = {own: (self.odds(words, own), self.odds(grams, own)) for own in (0, 1, None)}

    @staticmethod
    def slots(words: Words) -> np.ndarray:
        return (words.names % np.uint64(WORD_SLOTS)).astype(np.int64)

    def odds(self, counts: np.ndarray, own: int | None) -> np.ndarray:
        """Log-odds; for ``own`` 0 or 1, as a text with that label sees them without itself."""
        counts = counts.copy()
        if own is not None:
            counts[own] = np.maximum(counts[own] - 1, 0)
        share = self.texts / self.texts.sum()
        rates = (counts + CAUTION * share[:, None]) / self.texts[:, None]
        return np.log(rates[1] / rates[0]).astype(np.float32)

    def features(self, words: Words, own: int | None = None) -> np.ndarray:
        """Evidence of each distinct word: its own, and the mean and strongest of its characters."""
        by_word, by_gram = self.tables[own]
        slots, owner = words.grams()
        found, strongest = by_gram[slots], np.full(len(words.names), -9, np.float32)
        np.maximum.at(strongest, owner, found)
        mean = np.bincount(owner, found, len(strongest)) / np.maximum(np.bincount(owner, minlength=len(strongest)), 1)
        return np.column_stack([by_word[self.slots(words)], mean, np.where(strongest == -9, 0, strongest)]).astype(np.float32)


class Model:
    """Scores texts; ``fit`` makes one from labelled texts."""

    def __init__(self, evidence: Evidence, net: dict, scale: tuple[float, float]):
        evidence.tables = {None: evidence.tables[None]}
        self.evidence, self.net, self.scale = evidence, net, scale

    @staticmethod
    def fit(texts: list[bytes | None], labels: np.ndarray, share: float) -> Model | None:
        """``share`` is that of toxic texts among all; None when a class has no example."""
        some = [i for i, text in enumerate(texts) if text and text.strip()]
        texts, labels = [texts[i] for i in some], labels[some]
        if len(set(labels.tolist())) < 2:
            return None
        evidence = Evidence(texts, labels)
        seen = [evidence.features(w, int(y))[w.texts[0]] for w, y in ((Words([t]), y) for t, y in zip(texts, labels, strict=True))]
        net = gru.fit(seen, labels, WIDTH)
        worst = np.array([gru.run(net, x[at] * ok[:, :, None], ok).max() for x in seen for at, ok in [gru.windows(len(x), WIDTH)]])
        # Logits of whole texts become chances at the share of toxic texts among all.
        weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
        design, theta = np.column_stack([worst, np.ones(len(worst))]), np.array([1.0, 0.0])
        for _ in range(60):
            p = gru.sigmoid(design @ theta)
            slope = design.T @ (weight * (labels - p)) - (theta - [1, 0])
            step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + np.eye(2), slope)
            theta = theta + step * min(1.0, 1 / max(np.linalg.norm(step), 1e-9))
        return Model(evidence, net, (float(theta[0]), float(theta[1])))

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        """The chance that each text is toxic; 0 for texts without words."""
        words = Words(texts)
        features = self.evidence.features(words)
        made = [(i, *gru.windows(len(ids), WIDTH)) for i, ids in enumerate(words.texts) if len(ids)]
        worst = np.full(len(texts), -np.inf)
        if made:
            ids = np.concatenate([words.texts[i][at] for i, at, _ in made])
            real = np.concatenate([ok for _, _, ok in made])
            owner = np.repeat([i for i, _, _ in made], [len(ok) for _, _, ok in made])
            for i in range(0, len(ids), SLAB):
                part = slice(i, i + SLAB)
                np.maximum.at(worst, owner[part], gru.run(self.net, features[ids[part]] * real[part][:, :, None], real[part]))
        read = np.isfinite(worst)
        return np.where(read, gru.sigmoid(self.scale[0] * np.where(read, worst, 0) + self.scale[1]), 0.0)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Model | None:
    """Fit a model on at most ``per_class`` toxic and as many other labelled texts.

    ``labels`` holds doc_id and toxic (0 or 1; other values are left out). The texts are picked
    by a hash of their id. Without an example of each class there is no model. One task reads the
    picked texts and fits the model; only the model reaches the driver.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("y")).filter("id IS NOT NULL AND y IN (0, 1)")
    share = usable.agg(F.avg("y")).first()[0]
    if not share or share == 1:
        return None
    picked = [usable.filter(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(per_class) for y in (0, 1)]
    few = stage(picked[0].unionByName(picked[1]), "toxicity-sample")
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("body")).join(F.broadcast(few), "id")

    def fit(batches):
        import pyarrow as pa

        read = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "y", "body")), strict=True)]
        if read:
            _, labels, texts = zip(*sorted(read, key=lambda r: (r[0], r[1], r[2] or b"")), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Model.fit(list(texts), np.array(labels), share))])], ["model"])

    made = rows.repartition(1).mapInArrow(fit, "model binary").collect()
    return pickle.loads(made[0].model) if made else None


def score(docs: DataFrame, model: Model | None, least: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on) added or replaced.

    Every window of every text is read. Null texts and texts without words score 0, as does every
    text without a model. Nothing but the text enters the score; an empty table stays empty.
    """
    if model is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    def chances(texts):
        import pyarrow as pa
        import pyarrow.compute as pc

        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ends // TEXTS_AT_ONCE)) + 1).tolist(), len(texts)]
        return pa.array(np.concatenate([model(texts[a:b].to_pylist()) for a, b in zip(cuts, cuts[1:], strict=False)]))

    scored = docs.withColumn("score", F.arrow_udf(chances, "double")(F.col("text").cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
