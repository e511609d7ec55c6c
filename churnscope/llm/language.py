"""Language identification by sparse logistic regression on character n-grams.

Features are hashed 1- to 3-grams of the lower-cased letters, weighted by TF-IDF
(a gram's share of the text's grams times its inverse document frequency). The
multinomial model is trained online with the follow-the-regularised-leader
rule, whose L1 part leaves most weights at exactly zero and whose L2 part keeps
the others small. A temperature fitted on texts set aside makes the winning
probability mean what it says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.llm.compression import held_out
from churnscope.llm.sampling import labelled_sample
from churnscope.sources.tables import table_path

#: Labelled texts per language that the model is fitted on.
SAMPLE = 600
BITS = 18
EPOCHS = 3
UNDETERMINED = "und"
#: Unicode has no letters from U+40000 on.
_LETTER = np.array([chr(c).isalpha() for c in range(0x40000)])


def grams(text: str | None) -> np.ndarray:
    """Hashes of the 1- to 3-grams of a text's letters; other characters part words."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _LETTER[np.minimum(codes, len(_LETTER) - 1)]
    if not letter.any():
        return np.zeros(0, dtype=np.uint32)
    codes = np.where(letter, codes, np.uint32(32))
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap behind each word
    codes = np.concatenate(([np.uint32(32)], codes[keep]))
    spread, shift = np.uint32(2654435761), np.uint32(32 - BITS)
    two = codes[:-1] * np.uint32(40503) + codes[1:]
    three = two[:-1] * np.uint32(40503) + codes[2:]
    return np.concatenate([((g + np.uint32(n)) * spread) >> shift for n, g in enumerate((codes, two, three))])


@dataclass
class LanguageModel:
    """Weight per gram and language, inverse document frequencies included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, found: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for i in range(0, len(found), 1 << 20):
            total += self.weights[found[i:i + (1 << 20)]].sum(axis=0, dtype=np.float64)
        return total / len(found) + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for text in texts:
            found = grams(text)
            if not len(found) or not self.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            p = softmax(self.logits(found) / self.temperature)
            names.append(self.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return names, scores


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = EPOCHS,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.01
               ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of a multinomial model from sparse rows (indices, values), one update a row."""
    size = (1 << BITS) + 1  # the last row is the bias
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def solved(i: np.ndarray) -> np.ndarray:
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0,
                        -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            index, value = rows[r]
            index, value = np.append(index, size - 1), np.append(value, 1.0)
            w = solved(index)
            error = softmax(value @ w)
            error[labels[r]] -= 1.0
            g = value[:, None] * error
            before = n[index]
            z[index] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / alpha * w
            n[index] = before + g * g
    w = solved(np.arange(size))
    return w[:-1], w[-1]


def fit_language(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text",
                 label: str = "label") -> LanguageModel:
    """Fit on at most ``sample`` texts per language; a fifth of them set the temperature.

    Without labelled text the model knows no language and answers 'und'.
    """
    limit_text_batches(docs.sparkSession)
    rows = labelled_sample(docs, labels, sample, key, text, label).toPandas().sort_values(["place", "text"])
    counted = [np.unique(grams(t), return_counts=True) for t in rows["text"]]
    keep = np.array([len(i) > 0 for i, _ in counted], dtype=bool)
    rows, counted = rows[keep], [c for c, k in zip(counted, keep) if k]
    languages = sorted(rows["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    df = np.zeros(1 << BITS)
    for index, _ in counted:
        df[index] += 1
    # Term shares are tiny; the common factor brings values near 1.
    idf = 100 * (np.log((1 + len(counted)) / (1 + df)) + 1)
    sparse = [(index, count / count.sum() * idf[index]) for index, count in counted]
    target = np.array([languages.index(v) for v in rows["label"]])
    aside = np.arange(len(sparse)) % 5 == 4
    w, bias = train_ftrl([s for s, a in zip(sparse, aside) if not a], target[~aside], len(languages))
    model = LanguageModel(languages, (w * idf[:, None]).astype(np.float32), bias)
    if aside.any():
        logits = np.array([value @ w[index] + bias for (index, value), a in zip(sparse, aside) if a])
        steps = np.geomspace(0.05, 100, 161)
        # One imagined mistake keeps a model that made none from claiming certainty.
        slip = 1 / (len(logits) + 2)
        right = [np.clip(softmax(logits / t)[np.arange(len(logits)), target[aside]], 1e-12, 1 - 1e-12) for t in steps]
        loss = [-((1 - slip) * np.log(p) + slip * np.log(1 - p)).mean() for p in right]
        model.temperature = float(steps[int(np.argmin(loss))])
    return model


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score); 'und' and 0 for null texts and texts without a letter."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predicted(text)


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    aside = held_out(F.col("doc_id"), 4, 2)
    model = fit_language(docs, docs.where(~aside).select("doc_id", F.col("lang").alias("label")))
    return docs.select("doc_id", aside.alias("held_out"), identify(model, F.col("text")).alias("_p")).select(
        "doc_id", "held_out", "_p.lang_pred", "_p.score")
