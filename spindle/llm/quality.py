"""Document quality from a classifier's evidence and the record of the site it comes from.

The classifier judges each text alone. Its chances, averaged over the documents of a host and of each
path on it, say how good the site is; sites with few documents are drawn toward their host, and
hosts toward the whole collection, by as much as such averages are seen to differ (empirical
Bayes). A document's final chance combines its own evidence with that of its neighbours.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.llm.gru import sigmoid
from spindle.llm.shared import stage
from spindle.llm.words import each_text

SYMBOLS = b"#*$%&|<>{}[]=_~^\\"
FEATURES = 9


def describe(text: bytes | None, words: np.ndarray) -> list[float]:
    """Measures of a text that tell prose from lists, symbols, shouting and repetition.

    ``words`` are the fingerprints of its words.
    """
    text = text or b""
    n, size, distinct = max(len(words), 1), max(len(text), 1), len(np.unique(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        math.log1p(len(words)),
        distinct / n,
        math.log(distinct + 1) / math.log(n + 1.5),
        len(text) / n / 10,
        (len(text) - len(text.translate(None, SYMBOLS))) / size * 10,
        (len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size * 3,
        (len(text) - len(text.translate(None, b"0123456789"))) / size * 10,
        (len(text) - len(text.translate(None, b"!?"))) / n,
        len(set(lines)) / max(len(lines), 1),
    ]


def fit(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps: centre, spread and weights (the last is the bias)."""
    centre, spread = rows.mean(0), rows.std(0) + 1e-6
    x = np.column_stack([np.clip((rows - centre) / spread, -5, 5), np.ones(len(rows))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ weights)
        weights = weights + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(len(weights)), x.T @ (labels - p) - weights)
    return centre, spread, weights


def concentration(groups: DataFrame, mean: str, toward: str) -> float:
    """How many documents the prior of a group is worth, from how far group means lie from it.

    ``groups`` has n documents per group. Differences no larger than chance give a strong prior.
    """
    m, p, n = F.col(mean), F.col(toward), F.col("n")
    r = groups.agg(F.sum(n * (m - p) ** 2).alias("between"), F.sum(p * (1 - p)).alias("chance"), F.sum(n * p * (1 - p)).alias("most")).first()
    beyond = (r.between or 0) - (r.chance or 0)
    return min(max((r.most or 0) / beyond - 1, 1.0), 1e4) if beyond > 0 else 1e4


def log_odds(chance: Column) -> Column:
    inside = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(inside / (1 - inside))


def site_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", most_rows: int = 20_000, least: float = 0.5) -> DataFrame:
    """One row per document: doc_id, host, path, evidence, host_rate, path_rate, score, kept.

    ``evidence`` is the classifier's chance that the text alone is good, ``host_rate`` and
    ``path_rate`` the expected share of good documents there, ``score`` the combined chance and
    ``kept`` whether it reaches ``least``. The classifier is fitted on at most ``most_rows`` labelled
    documents (``labels``: doc_id, quality 0 or 1), picked by a hash of their id; all documents
    count toward the rates. A document doesn't count toward its own prior.

    Null and empty texts are judged as texts of no words. Documents without a host or path form one
    each. Without examples of both classes every document has evidence 0.5. Ids are expected to be
    unique and repeated rows count as often as they occur; an empty table gives an empty table.
    """

    def features(texts):
        import pyarrow as pa

        return pa.array([describe(t, w) for t, w in zip(texts.to_pylist(), each_text(texts), strict=True)], pa.list_(pa.float64()))

    place = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))]
    known = stage(docs.select("doc_id", *place, F.arrow_udf(features, "array<double>")(F.col("text").cast("binary")).alias("f")), "text-measures")
    marked = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("y")).filter("y IN (0, 1)")
    few = stage(marked.orderBy(F.xxhash64("labelled"), "labelled").limit(most_rows), "quality-sample")
    rows = sorted((r.y, r.f) for r in known.join(few, F.col("doc_id") == F.col("labelled")).select("y", "f").collect())
    y = np.array([r[0] for r in rows])
    centre, spread, weights = fit(np.array([r[1] for r in rows]), y) if len(set(y.tolist())) == 2 else (np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1))
    logit = F.lit(float(weights[-1]))
    for i in range(FEATURES):
        scaled = (F.col("f")[i] - float(centre[i])) / float(spread[i])
        logit = logit + float(weights[i]) * F.greatest(F.least(scaled, F.lit(5.0)), F.lit(-5.0))
    judged = stage(known.select("doc_id", "host", "path", (1 / (1 + F.exp(-logit))).alias("evidence")), "evidence")

    paths = judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    overall = judged.agg(F.avg("evidence")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumns({"mean": F.col("good") / F.col("n"), "prior": F.lit(overall)})
    weight = concentration(hosts, "mean", "prior")
    hosts = hosts.select("host", ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_rate"))
    paths = stage(paths.join(hosts, "host").withColumn("mean", F.col("good") / F.col("n")), "site-records")
    weight = concentration(paths, "mean", "host_rate")
    others = (F.col("good") - F.col("evidence") + weight * F.col("host_rate")) / (F.col("n") - 1 + weight)
    both = judged.join(paths.select("host", "path", "n", "good", "host_rate"), ["host", "path"]).withColumn("path_rate", others)
    combined = log_odds(F.col("evidence")) + log_odds(F.col("path_rate")) - log_odds(F.lit(overall))
    scored = both.withColumn("score", 1 / (1 + F.exp(-combined)))
    return scored.select("doc_id", "host", "path", "evidence", "host_rate", "path_rate", "score", (F.col("score") >= least).alias("kept"))
