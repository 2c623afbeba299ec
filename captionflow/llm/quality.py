"""Quality classifier by co-training: two views of a document teach each other.

The content view sees which byte trigrams the text is made of; the metadata view
sees language, source, length and line layout.  Both are logistic regressions.
In each round both score all unlabelled documents, and each labels those that it
is surest of for the other to learn from.  At the end both are calibrated and
combined on labelled documents that no round has used, and score every document.

Labelled documents are sampled, and a round adds a fixed number of examples, so
the models can be fitted on the driver.  Features are computed, and documents
scored, on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.llm.logistic import fit_softmax
from captionflow.llm.sampling import hashed_sample
from captionflow.session import table_path

CONTENT_SIZE = 1024
HASHED_VALUES = 64
# Trigrams of usual text that are added to each document, so that a short one isn't judged by a few words.
PRIOR_TRIGRAMS = 100
# Labelled documents that the models are fitted on.
SAMPLE_LABELLED = 6_000
ROUNDS = 2
# Of all unlabelled documents, a view labels so many of each class in a round, if it is sure enough.
TAUGHT = 500
SURE = 0.95
KEEP_FROM = 0.5
VIEW_COLUMNS = ("text", "lang", "source", "n_chars")
_BLOCK = 1 << 20


def content_features(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram occurs."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(CONTENT_SIZE)
    for at in range(0, max(len(data) - 2, 0), _BLOCK):
        b = data[at:at + _BLOCK + 2].astype(np.uint32)
        codes = (b[:-2] * np.uint32(65_599) + b[1:-1]) * np.uint32(2_654_435_761) + b[2:] * np.uint32(40_503)
        counts += np.bincount((codes ^ codes >> 15) % CONTENT_SIZE, minlength=CONTENT_SIZE)
    return counts.astype(np.float32)


def smoothed(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Square roots of trigram shares, drawn towards the usual ones if a text has few trigrams."""
    total = counts.sum(axis=1, keepdims=True)
    return np.sqrt((counts + PRIOR_TRIGRAMS * usual) / (total + PRIOR_TRIGRAMS))


def metadata_features(text: str | None, lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed language and source, and how long the text and its lines are."""
    features = np.zeros(HASHED_VALUES + 3, np.float32)
    for value in (f"lang={lang}", f"source={source}"):
        features[pd.util.hash_array(np.array([value], object))[0] % HASHED_VALUES] += 0.5
    length = 0 if n_chars is None or n_chars != n_chars else max(float(n_chars), 0)
    lines = (text or "").count("\n") + 1
    features[-3:] = np.log1p(length) / 10, np.log1p(lines) / 5, np.log1p(length / lines) / 10
    return features


def _logit(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ (weights[:-1, 1] - weights[:-1, 0]) + (weights[-1, 1] - weights[-1, 0])


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


@dataclass(frozen=True)
class QualityModel:
    """Usual trigram shares, weights of both views, each view's calibration, and how much each counts."""

    usual: np.ndarray
    views: tuple[np.ndarray, np.ndarray]
    calibrations: tuple[np.ndarray, np.ndarray]
    combination: np.ndarray

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of good quality by content, by metadata, and by both."""
        views = (smoothed(content, self.usual), metadata)
        logits = [_logit(_logit(x, w)[:, None], c) for x, w, c in zip(views, self.views, self.calibrations)]
        return _chance(logits[0]), _chance(logits[1]), _chance(_logit(np.stack(logits, axis=1), self.combination))


class CoTraining:
    """Both views while they learn; they start from labelled documents (``quality`` 0 or 1)."""

    def __init__(self, content: np.ndarray, metadata: np.ndarray, quality: np.ndarray) -> None:
        self.usual = (content / np.maximum(content.sum(axis=1, keepdims=True), 1)).mean(axis=0)
        views = (smoothed(content, self.usual), metadata)
        held_out = np.arange(len(quality)) % 4 == 0
        self.held_out = [view[held_out] for view in views], quality[held_out]
        self.examples = [[(view[~held_out], quality[~held_out])] for view in views]

    def fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of both views by what they know so far."""
        known = [[np.concatenate(column) for column in zip(*examples)] for examples in self.examples]
        return tuple(fit_softmax(features, quality, 2, l2=1e-5, steps=400) for features, quality in known)

    def teach(self, teacher: np.ndarray, content: np.ndarray, metadata: np.ndarray, quality: np.ndarray) -> None:
        """Give each view the documents that the other one (``teacher``) has labelled."""
        for view, features in enumerate((smoothed(content, self.usual), metadata)):
            taught = teacher != view
            self.examples[view].append((features[taught], quality[taught]))

    def model(self) -> QualityModel:
        """Both views, calibrated and combined on the documents held out."""
        weights = self.fit()
        views, truth = self.held_out
        logits = [_logit(view, w)[:, None] for view, w in zip(views, weights)]
        calibrations = tuple(fit_softmax(x, truth, 2) for x in logits)
        both = np.stack([_logit(x, c) for x, c in zip(logits, calibrations)], axis=1)
        return QualityModel(self.usual, weights, calibrations, fit_softmax(both, truth, 2))


def _features(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    values = [rows[c].astype(object).where(rows[c].notna(), None) for c in VIEW_COLUMNS]
    return (np.stack([content_features(text) for text in values[0]]),
            np.stack([metadata_features(*row) for row in zip(*values)]))


def _collect_features(docs: DataFrame, *marks: str) -> tuple[np.ndarray, ...]:
    """Content and metadata features of a few documents, then their columns ``marks``, in order of their IDs."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                content, metadata = _features(rows)
                yield rows[["doc_id", *marks]].assign(content=[x.tobytes() for x in content],
                                                      metadata=[x.tobytes() for x in metadata])

    schema = f"doc_id bigint, {''.join(f'{mark} int, ' for mark in marks)}content binary, metadata binary"
    rows = docs.select("doc_id", *VIEW_COLUMNS, *marks).mapInPandas(features, schema).toPandas()
    rows = rows.sort_values(["doc_id", *marks], kind="stable")
    return (np.frombuffer(b"".join(rows["content"]), np.float32).reshape(-1, CONTENT_SIZE),
            np.frombuffer(b"".join(rows["metadata"]), np.float32).reshape(-1, HASHED_VALUES + 3),
            *(rows[mark].to_numpy(int) for mark in marks))


def surest_documents(docs: DataFrame, usual: np.ndarray, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(teacher, quality, doc_id, logit)``: of all documents, those that each view is surest of.

    Each task gives ``TAUGHT`` at most per view and class.
    """
    least = float(np.log(SURE / (1 - SURE)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {(view, quality): pd.DataFrame({"doc_id": [], "logit": []}) for view in (0, 1) for quality in (0, 1)}
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch[start:start + 1000]
                content, metadata = _features(rows)
                for view, features in enumerate((smoothed(content, usual), metadata)):
                    logits = _logit(features, weights[view])
                    for quality in (0, 1):
                        found = pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "logit": logits if quality else -logits})
                        found = pd.concat([best[view, quality], found[found["logit"] >= least]])
                        best[view, quality] = found.nlargest(TAUGHT, "logit")
        for (view, quality), found in best.items():
            yield found.assign(teacher=view, quality=quality)

    return docs.select("doc_id", *VIEW_COLUMNS).filter("doc_id IS NOT NULL").mapInPandas(
        search, "teacher int, quality int, doc_id bigint, logit double")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on labels (doc_id, quality) and on what the views teach each other about the other documents.

    None if the labels don't show both classes.
    """
    marks = hashed_sample(labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]), SAMPLE_LABELLED)
    content, metadata, quality = _collect_features(docs.join(F.broadcast(marks), "doc_id"), "quality")
    if min(np.sum(quality == 0), np.sum(quality == 1)) < 8:
        return None
    training = CoTraining(content, metadata, quality)
    taught = labels.select("doc_id")
    for _ in range(ROUNDS):
        found = surest_documents(docs, training.usual, training.fit()).checkpoint()
        new = found.join(taught, "doc_id", "left_anti").dropDuplicates(["teacher", "doc_id"])
        surest = [new.filter((F.col("teacher") == view) & (F.col("quality") == quality))
                  .orderBy(F.desc("logit"), "doc_id").limit(TAUGHT) for view in (0, 1) for quality in (0, 1)]
        chosen = reduce(DataFrame.union, surest).select("doc_id", "teacher", "quality").checkpoint()
        content, metadata, teacher, quality = _collect_features(
            docs.join(F.broadcast(chosen), "doc_id"), "teacher", "quality")
        training.teach(teacher, content, metadata, quality)
        taught = taught.union(chosen.select("doc_id"))
    return training.model()


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality``: struct of the chances ``content``, ``metadata`` and ``both`` that a document is good.

    NULLs count as missing values and an empty text as one without trigrams.
    Without a model, every chance is 1.  A column named quality is replaced.
    """
    @F.pandas_udf("content double, metadata double, both double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        if model is None or not len(text):
            chances = (np.ones(len(text)),) * 3
        else:
            rows = pd.DataFrame(dict(zip(VIEW_COLUMNS, (text, lang, source, n_chars))))
            parts = [model.scores(*_features(rows[i:i + 1000])) for i in range(0, len(rows), 1000)]
            chances = [np.concatenate(part) for part in zip(*parts)]
        return pd.DataFrame(dict(zip(("content", "metadata", "both"), chances)))

    return docs.withColumn("quality", score(*VIEW_COLUMNS))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document by content, by metadata and by both, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    model = train_quality_model(docs, spark.read.parquet(table_path(tables, "labels")))
    return score_quality(docs.select("doc_id", *VIEW_COLUMNS), model).select(
        "doc_id", F.col("quality.content").alias("content_score"), F.col("quality.metadata").alias("metadata_score"),
        F.col("quality.both").alias("score"), (F.col("quality.both") >= KEEP_FROM).alias("keep"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier doesn't reject."""
    model = train_quality_model(docs, spark.read.parquet(table_path(tables, "labels")))
    return score_quality(docs, model).filter(F.col("quality.both") >= KEEP_FROM).select(*docs.columns)
