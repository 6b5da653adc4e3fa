"""Sample documents so that sources, languages and topics have given shares of all words or tokens.

Iterative proportional fitting rakes the sampling rates of the cells source x language x topic. The rate
of a cell is the product of a factor for its source, one for its language and one for its topic. Each
round fits the factors of all sources to their targets, inside Spark, and then scales those of languages and topics
by how far the sampled words miss theirs. No rate exceeds 1, so nothing is repeated: where a category has too
little text, all of it is taken and the others come as near to their shares as the rest allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.shared import once_udf, stage
from spindle.llm.tokenizer import encoded
from spindle.llm.words import each_text

OTHERS = "(others)"
SLOTS = 128
# Profiles are whole numbers, so that their sums don't depend on the order of the rows.
SCALE = 1 << 20
# Rounds of raking, and the share of all sampled words that may still move in the last one.
ROUNDS = 200
STILL = 1e-6


def profile(words: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed words, times SCALE: texts on one topic lie close together."""
    counts = np.bincount((words % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    return np.rint(np.sqrt(counts / max(len(words), 1)) * SCALE).astype(np.int32)


def token_counts(texts, ranks: str | None):
    """Tokens of each text of an Arrow binary array; null for all without a rank file."""
    import pyarrow as pa

    if ranks is None:
        return pa.nulls(len(texts), pa.int64())
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([(text or b"").decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
    return pa.array(np.diff(encoded(texts, ranks)[1]), pa.int64())


def topics(profiles: np.ndarray, count: int, seed: int = 11) -> np.ndarray:
    """Centres of ``count`` topics by k-means."""
    rng = np.random.default_rng(seed)
    centres = profiles[rng.permutation(len(profiles))[:count]]
    for _ in range(25):
        nearest = (profiles @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        centres = np.array([profiles[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def nearest(profiles, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow array of profiles as a matrix, and the topic of each."""
    rows = profiles.flatten().to_numpy(zero_copy_only=False).reshape(-1, SLOTS)
    return rows, (rows / SCALE @ centres.T - (centres**2).sum(1) / 2).argmax(1)


def settled(profiles: DataFrame, centres: np.ndarray, rounds: int = 25, still: float = 1e-3) -> np.ndarray:
    """``centres`` after k-means rounds over all ``profiles``, until none moves by more than ``still``."""
    for _ in range(rounds):

        def sums(batches, centres=centres):
            import pyarrow as pa

            total = np.zeros((len(centres), SLOTS + 1), np.int64)
            for batch in batches:
                rows, topic = nearest(batch.column(0), centres)
                for k in range(len(centres)):
                    total[k, :SLOTS] += rows[topic == k].sum(0, dtype=np.int64)
                    total[k, SLOTS] += np.count_nonzero(topic == k)
            k, slot = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(k.ravel()), pa.array(slot.ravel()), pa.array(total.ravel())], ["topic", "slot", "total"])

        total = np.zeros((len(centres), SLOTS + 1))
        for r in profiles.mapInArrow(sums, "topic int, slot int, total bigint").groupBy("topic", "slot").agg(F.sum("total").alias("total")).collect():
            total[r.topic, r.slot] = r.total
        count = total[:, SLOTS:]
        moved = np.where(count > 0, total[:, :SLOTS] / np.maximum(count, 1) / SCALE, centres)
        step, centres = np.sqrt(((moved - centres) ** 2).sum(1)).max(), moved
        if step <= still:
            break
    return centres


def cell_rates(words: np.ndarray, wanted: np.ndarray, pull: np.ndarray, keep: float) -> np.ndarray:
    """Sampling rates (source, cell) that take ``wanted`` words of each source, or all if it has no more.

    ``words`` are the sizes of its cells and ``pull`` the factors of these, the same for all sources. A
    source without words gets the rate ``keep``.
    """
    order = np.argsort(-pull, kind="stable")
    sizes, strength = words[:, order], pull[order]
    # With the k strongest cells taken whole, the others must give the rest.
    whole = np.cumsum(sizes, 1) - sizes
    rest = np.cumsum((sizes * strength)[:, ::-1], 1)[:, ::-1]
    factor = np.divide(wanted[:, None] - whole, rest, out=np.full(sizes.shape, np.inf), where=rest > 0)
    fits = factor * strength <= 1
    found = np.where(fits.any(1), np.maximum(factor[np.arange(len(words)), fits.argmax(1)], 0), np.inf)
    rates = np.minimum(np.multiply(found[:, None], pull, out=np.zeros(words.shape), where=pull > 0), 1)
    return np.where(words.sum(1, keepdims=True) > 0, rates, np.where(pull > 0, keep, 0.0))


def targets(shares: dict[str, float], words: np.ndarray) -> np.ndarray:
    """Target shares of the named categories and, last, of all others together.

    ``words`` are the sizes in the same order. If the named ones leave nothing of 1, the others keep their part of all words.
    """
    rest = 1 - sum(shares.values())
    if rest > 1e-9:
        return np.array([*shares.values(), rest])
    rest = words[-1] / max(words.sum(), 1)
    return np.array([*(share * (1 - rest) for share in shares.values()), rest])


def mix_sources(docs: DataFrame, sources: dict[str, float], languages: dict[str, float], n_topics: int = 8, keep: float = 0.5, fitted_on: int = 5000, seed: int = 1, ranks: str | None = None) -> DataFrame:
    """One row per document: doc_id, source, lang, topic, words, tokens, probability, sampled.

    With ``ranks``, a tokenizer's rank file, all shares below are shares of its tokens instead of
    words. Without it ``tokens`` is null.

    ``sources`` and ``languages`` give target shares of the words; what they leave of 1 goes to the
    categories they don't name. If they leave nothing, these keep their own part of the
    words, so only a category named with a share of 0 is left out. Languages not named are taken together;
    every source not named has a target of its own, in proportion to the square root of its size. Topics get shares in proportion to the square roots of
    their sizes, so that small ones gain and large ones lose. Topics are found in
    all documents, starting from those of about ``fitted_on`` picked by a hash of their id. The decision depends on ``doc_id`` and ``seed`` only, so a repeated
    run, and a repeated row, gets the same one.

    Null and empty texts have no words: they count for nothing and are sampled at the rate of their
    cell. A null source counts as an empty one, a null language as not named, a null doc_id as one id. An empty table
    gives an empty table; other columns are ignored.
    """
    for name, shares in (("sources", sources), ("languages", languages)):
        if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
            raise ValueError(f"the shares of {name} must be positive and add up to 1 at most; got {shares}")
    body = F.col("text").cast("binary")
    luck = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)

    def measured(texts):
        import pyarrow as pa

        split = list(each_text(texts))
        profiles = pa.array([profile(words) for words in split], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([profiles, pa.array([len(w) for w in split], pa.int64()), token_counts(texts, ranks)], ["profile", "words", "tokens"])

    read = docs.select("doc_id", "source", "lang", F.arrow_udf(measured, "struct<profile:array<int>,words:bigint,tokens:bigint>")(body).alias("t"), luck.alias("luck"))
    known = stage(read.select("doc_id", "source", "lang", "t.*", "luck"), "measured")
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < fitted_on / max(known.count(), 1))
    seen = sorted(r.profile for r in picked.select("profile").collect())
    centres = settled(known.select("profile"), topics(np.array(seen) / SCALE, n_topics)) if seen else np.zeros((1, SLOTS))

    def placed(profiles):
        import pyarrow as pa

        return pa.array(nearest(profiles, centres)[1], pa.int32())

    known = known.withColumn("topic", once_udf("int")(placed)("profile")).drop("profile")
    known = known.withColumns({"s": F.coalesce("source", F.lit("")), "l": F.when(F.col("lang").isin(list(languages)), F.col("lang")).otherwise(OTHERS)})
    cells = stage(known.groupBy("s", "l", "topic").agg(F.sum(F.coalesce("tokens", "words")).alias("words")), "cells")
    chances = stage(_chances(cells, sources, languages, len(centres), keep), "chances")
    result = known.join(chances, ["s", "l", "topic"])
    return result.select("doc_id", "source", "lang", "topic", "words", "tokens", "probability", (F.col("luck") < F.col("probability")).alias("sampled"))


def _chances(cells: DataFrame, sources: dict[str, float], languages: dict[str, float], n_topics: int, keep: float) -> DataFrame:
    """The sampling probability of every cell (s, l, topic).

    Sources stay in Spark, one row each; only the sums over all of them for each language and topic reach the driver.
    """
    places = [(lang, topic) for lang in [*languages, OTHERS] for topic in range(n_topics)]
    at = [F.sum(F.when((F.col("l") == lang) & (F.col("topic") == topic), F.col("words")).otherwise(0)).cast("double") for lang, topic in places]
    every = stage(cells.groupBy("s").agg(F.array(*at).alias("words"), F.sum("words").cast("double").alias("size")), "source-words")
    named = F.col("s").isin(list(sources))
    known = {r.s: r.size for r in every.filter(named).select("s", "size").collect()}
    total, others, roots = every.agg(F.sum("size"), F.sum(F.when(~named, F.col("size"))), F.sum(F.when(~named, F.sqrt("size")))).first()
    sizes = np.array([*(known.get(s, 0.0) for s in sources), others or 0.0])
    share = np.where(sizes > 0, targets(sources, sizes), 0)
    share = share / max(share.sum(), 1e-300)
    own = F.sqrt("size") * float(share[-1] / max(roots or 0, 1e-300))
    for s, part in zip(sources, share.tolist(), strict=False):
        own = F.when(F.col("s") == s, F.lit(part)).otherwise(own)
    shared, goal, scale = every.withColumn("own", own), keep * (total or 0), keep * (total or 0)
    while True:
        # Sources with less than their part are taken whole, and all others make up for it.
        short = F.col("own") * scale >= F.col("size")
        whole, rest = shared.agg(F.sum(F.when(short, F.col("size")).otherwise(0.0)), F.sum(F.when(~short, F.col("own")).otherwise(0.0))).first()
        if not rest or (goal - whole) / rest <= scale * (1 + 1e-12):
            break
        scale = (goal - whole) / rest
    rows = shared.select("s", "words", F.least("size", F.col("own") * scale).alias("wanted"))

    def read(batch, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = batch.column("words").flatten().to_numpy().reshape(-1, len(places))
        return words, cell_rates(words, batch.column("wanted").to_numpy(), pull, keep)

    def sampled(pull: np.ndarray) -> np.ndarray:
        """Words taken of each (language, topic)."""

        def sums(batches):
            import pyarrow as pa

            total = np.zeros(len(places))
            for batch in batches:
                words, rates = read(batch, pull)
                total += (words * rates).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["taken"])

        found = [r.taken for r in rows.mapInArrow(sums, "taken array<double>").collect()]
        return np.array(found).reshape(-1, len(places)).sum(0).reshape(-1, n_topics)

    def wants(words: np.ndarray, share: np.ndarray) -> np.ndarray:
        share = np.where(words > 0, share, 0)
        return share / max(share.sum(), 1e-300)

    sums = every.agg(*(F.coalesce(F.sum(F.col("words")[i]), F.lit(0.0)) for i in range(len(places)))).first()
    all_words = np.array(sums).reshape(-1, n_topics)
    by_language, by_topic = all_words.sum(1), all_words.sum(0)
    goals = wants(by_language, targets(languages, by_language)), wants(by_topic, np.sqrt(by_topic))
    pull, before = np.ones(all_words.shape), np.zeros(all_words.shape)
    for _ in range(ROUNDS):
        now = sampled(pull.ravel())
        if np.abs(now - before).sum() <= STILL * now.sum():
            break
        before = now
        for axis, goal in enumerate(goals):
            have = now.sum(1 - axis)
            ratio = np.divide(goal * have.sum(), have, out=np.ones(len(goal)), where=have > 0)
            ratio = ratio[:, None] if axis == 0 else ratio
            now, pull = now * ratio, pull * ratio
        pull = np.where(pull > 0, np.clip(pull / pull.max(), 1e-12, 1), 0)
    final = pull.ravel()

    def chances(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("s"), pa.array(read(batch, final)[1].tolist(), pa.list_(pa.float64()))], ["s", "rates"])

    rated = rows.mapInArrow(chances, "s string, rates array<double>")
    names = F.array(*(F.struct(F.lit(lang).alias("l"), F.lit(topic).alias("topic")) for lang, topic in places))
    return rated.select("s", F.inline(F.arrays_zip(names.alias("at"), "rates"))).select("s", "at.l", "at.topic", F.col("rates").alias("probability"))
