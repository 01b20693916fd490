"""Toxic passages: maximum-scoring segments of token log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantcut.llm.work import written

#: Labelled documents that the model learns from at most; a hash of the identifier decides which.
TRAINING_DOCS = 20_000
#: Letters of a word that stand for it where the word itself says nothing.
STEM = 4
#: Documents that the Dirichlet prior of a token is worth, divided as the classes are.
PRIOR = 1.0
#: Standard errors by which every log-odds is moved towards zero.
ERRORS = 2.5
#: What every token costs a passage, so that a slight leaning of common words, such as those of one
#: language, never adds up to a passage.
DRIFT = 0.5
#: A passage counts if chance yields one as strong in fewer than this share of clean documents.
SIGNIFICANT = 0.02
#: Trial values for the scale of chance scores.
SCALES = np.arange(0.05, 4.0, 0.05)

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings (marked by ``*``), and the calibration of passage scores."""

    weights: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    density: float = 1.0
    intercept: float = -3.0
    slope: float = 1.0

    def surprise(self, score: float, n_words: int) -> float:
        """How far a passage score exceeds what chance yields in a clean text of this length."""
        return self.scale * score - math.log(self.density * max(n_words, 1))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * math.log1p(evidence)))))


def maximal_segments(scored: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)`` of a token sequence, in one pass.

    ``scored`` has position and weight of the tokens that have one; every other
    token costs ``drift``.  No segment can be made better by growing or
    shrinking it, and none overlap.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before it, total at its end
    lower: list[int] = []  # by segment: the nearest earlier one that starts at a lower total, or -1
    total, at = 0.0, 0
    for position, weight in scored:
        before = total - drift * (position - at)
        total, at = before + weight, position + 1
        if weight <= 0:
            continue
        first, low = position, before
        k = len(found) - 1
        while k >= 0 and found[k][2] >= low:
            k = lower[k]
        while k >= 0 and found[k][3] < total:
            first, low = found[k][0], found[k][2]
            k, merged = lower[k], k
            del found[merged:], lower[merged:]
        found.append((first, position, low, total))
        lower.append(k)
    return [(first, last, high - low) for first, last, low, high in found]


def _weighted(text: str, weights: dict[str, float]) -> tuple[int, list[tuple[int, float]]]:
    words = _WORD.findall(text.lower())
    get = weights.get
    found = ((i, get(w) or get(w[:STEM] + "*")) for i, w in enumerate(words))
    return len(words), [(i, x - DRIFT) for i, x in found if x]


def _token_counts(labelled: DataFrame) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = F.transform(words, lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("*")))
    found = labelled.select("toxic", F.explode(F.array_union(words, stems)).alias("token"))
    return found.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("docs"))


def learn_weights(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of each word and word beginning between toxic and clean texts.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  Document counts get a
    Dirichlet prior without preference for a class, and what chance could
    explain is taken off, so that only tokens with firm evidence have a weight.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return {}
    prior = [PRIOR * n / (n_toxic + n_clean) for n in (n_toxic, n_clean)]
    seen = [F.col("toxic") + prior[0], F.col("docs") - F.col("toxic") + prior[1]]
    odds = F.log(seen[0] / prior[0]) - F.log(seen[1] / prior[1])
    error = F.sqrt(1 / seen[0] + 1 / seen[1])
    weight = F.signum(odds) * (F.abs(odds) - ERRORS * error)
    firm = _token_counts(labelled).where("docs > 1").select("token", weight.alias("weight")).where(F.abs(odds) > ERRORS * error)
    return {r["token"]: r["weight"] for r in firm.collect()}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak pull of the slope to zero."""
    points, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(points @ w, -30, 30)))
        pull = np.array([1e-3, 1e-1])
        step = np.linalg.solve((points * (p * (1 - p))[:, None]).T @ points + np.diag(pull), points.T @ (y - p) - pull * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> ToxicityModel:
    """Learn a model from at most :data:`TRAINING_DOCS` labelled documents.

    ``labels`` has the identifier and ``toxic``; rows without a label are left
    out, and a document that is labelled twice counts as toxic if either label
    says so.  Two thirds of the documents give the weights, the others the
    calibration.  Without both toxic and clean documents, every text gets the
    same low score.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy(F.col(id_col).alias("labelled_id"))
    chosen = known.agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("labelled_id")).limit(TRAINING_DOCS)
    chosen = written(chosen, "labelled-ids")  # at most TRAINING_DOCS rows
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled_id")).select("labelled_id", "toxic", text)
    labelled = written(found, "labelled-texts")
    for_weights = F.pmod(F.xxhash64("labelled_id", F.lit(1)), F.lit(3)) > 0
    model = ToxicityModel(learn_weights(labelled.where(for_weights)))
    weights = model.weights

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_weighted(x.as_py(), weights) for x in batch.column("text")]
            best = [max((s for _, _, s in maximal_segments(x, DRIFT)), default=0.0) for _, x in rows]
            chance = [
                (np.exp(np.outer(SCALES, [w for _, w in x])).sum(axis=1) + (n - len(x)) * np.exp(-SCALES * DRIFT)).tolist()
                for n, x in rows
            ]
            yield pa.RecordBatch.from_pydict({"n": pa.array([n for n, _ in rows], pa.int64()), "best": best, "chance": pa.array(chance, pa.list_(pa.float64()))})

    clean = labelled.where(~for_weights & (F.col("toxic") == 0)).mapInArrow(measure, "n long, best double, chance array<double>").toPandas()
    if not weights or not clean.n.sum():
        return model
    # Chance scores fall off exponentially; the scale is where the expected exponential of a token's weight is one.
    expected = np.stack(clean.chance).sum(axis=0) / clean.n.sum()
    model.scale = float(SCALES[max(np.flatnonzero(expected <= 1), default=0)])
    model.density = float(len(clean) / (clean.n * np.exp(-model.scale * clean.best)).sum())
    scored = passages(labelled.where(~for_weights), model, "text").select("evidence", "row.toxic").toPandas()
    model.intercept, model.slope = _logistic(np.log1p(scored.evidence.to_numpy()), scored.toxic.to_numpy())
    model.slope = max(model.slope, 0.0)
    return model


def passages(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    """Score whole texts and list their toxic passages.

    Returns ``row`` (the input row without its text, as a struct), ``score`` (0
    to 1), ``evidence`` and ``passages``: first and last word and score of
    every passage that chance hardly yields in a clean text.  Null and empty
    texts have no passage and get the lowest score.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = "array<struct<first_word: int, last_word: int, score: double>>"
    schema = f"row {rows.schema['row'].dataType.simpleString()}, score double, evidence double, passages {parts}"
    limit = -math.log(-math.log1p(-SIGNIFICANT))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("first_word", "last_word", "score")
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            scores, evidences, found = [], [], []
            for text in batch.column("text"):
                n, scored = _weighted(text.as_py(), model.weights)
                strong = [x for x in maximal_segments(scored, DRIFT) if model.surprise(x[2], n) > limit]
                evidence = sum(model.surprise(x[2], n) for x in strong)
                evidences.append(evidence)
                scores.append(model.probability(evidence))
                found.append([dict(zip(names, x, strict=True)) for x in strong])
            columns = [batch.column("row"), pa.array(scores, pa.float64()), pa.array(evidences, pa.float64()), pa.array(found, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "score", "evidence", "passages"])

    return rows.mapInArrow(each, schema)


def held_out(row_id: Column) -> Column:
    """Whether a document is never learned from: a third of all, by the checksum of its identifier."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
