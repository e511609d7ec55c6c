"""Quality classifier by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled text. A text is compressed
in blocks with either one: prose like the good examples gets smaller with the
good dictionary. The difference of the two sizes over their sum says which
side a text resembles. Text that repeats itself resembles neither; it shows in
the difference between the blocks' size and the size of the text compressed as
a whole. Logistic regression on labelled text that the dictionaries have not
seen turns both differences into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.llm.sampling import labelled_sample
from churnscope.sources.tables import table_path

#: Labelled texts per class that the dictionaries and the calibration are fitted on.
SAMPLE = 1500
DICTIONARY_BYTES = 64_000
BLOCK_BYTES = 2_000
LEVEL = 3


def _blocks(data: bytes) -> list[bytes]:
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or plain content where there is too little text to train on."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES] or b"\n" * 8


@dataclass
class CompressionModel:
    """Dictionaries and logistic weights; small, and shipped to every task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            d = zstandard.ZstdCompressionDict(content)
            d.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))
        return [*made, zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)]

    def differences(self, text: str | None) -> tuple[float, ...]:
        """Normalised size differences of a text: good against bad, and whole against blocks."""
        data = (text or "").encode()
        if not data:
            return 0.0, 0.0, 0.0
        good, bad, plain = self._compressors
        blocks = _blocks(data)
        a, b = (sum(len(c.compress(x)) for x in blocks) for c in (good, bad))
        whole, apart = len(plain.compress(data)), sum(len(plain.compress(x)) for x in blocks)
        return 100 * (b - a) / (a + b), 10 * (apart - whole) / (apart + whole), 10 * (len(data) - whole) / (len(data) + whole)

    def probability(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.differences(t) for t in texts], dtype=float).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(_terms(x) @ np.array(self.weights), -30, 30)))


def _terms(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x, x[:, 2] ** 2])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Newton's method for ridge-penalised logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_compression(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id",
                    text: str = "text", label: str = "label") -> CompressionModel:
    """Fit on at most ``sample`` texts per class (label 1 good, 0 bad).

    Two thirds of the sample build the dictionaries, the rest calibrates. With
    no labelled text every score is 0.5.
    """
    limit_text_batches(docs.sparkSession)
    rows = labelled_sample(docs, labels, sample, key, text, label).toPandas().sort_values(["place", "text"])
    rows["text"] = rows["text"].fillna("")
    by_class = rows.groupby("label")["place"].rank(method="first", pct=True)
    build, calibrate = rows[by_class <= 2 / 3], rows[by_class > 2 / 3]
    texts = {c: [t.encode() for t in build.loc[build["label"] == c, "text"]] for c in (0, 1)}
    model = CompressionModel(_dictionary(texts[1]), _dictionary(texts[0]))
    if calibrate.empty:
        model.weights = (0.0,) * 5
        return model
    x = _terms(np.array([model.differences(t) for t in calibrate["text"]], dtype=float))
    # The sample takes as many of either class; the score should reflect how common they are.
    share = labels.where(F.col(label).isNotNull()).agg(F.avg(F.col(label).cast("double"))).first()[0]
    here = float(calibrate["label"].mean())
    weights = _logistic(x, calibrate["label"].to_numpy(float))
    if 0 < here < 1 and 0 < share < 1:
        weights[0] += np.log(share / (1 - share)) - np.log(here / (1 - here))
    model.weights = tuple(float(v) for v in weights)
    return model


def quality_score(model: CompressionModel, text: Column) -> Column:
    """Probability that a text is good; null and empty texts get a score too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(texts.tolist()))

    return score(text)


#: Scores from here on count as good.
THRESHOLD = 0.3


def held_out(key: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a row is kept from training: its key's CRC-32 leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> CompressionModel:
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit_compression(docs, known)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_on_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
