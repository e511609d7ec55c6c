"""Chained imputation: every column with gaps is predicted from all others, in rounds.

Rows are encoded as centred numbers: a numeric column by its value and its
logarithm, which lets products and ratios be predicted by sums, a text column
by one indicator per level. A round predicts each gap by ridge regression on
the other columns as the round before filled them; for text, the level with the
highest prediction is taken. The regressions of a round need sums of products
only, which one pass over the training rows collects, so the rows never meet in
one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.features import MODEL_CLASSES, FittedModel

#: Most frequent levels of a text column that are told apart, and can be filled in.
MAX_LEVELS = 50
RIDGE = 1e-3


def _log(x: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.log1p(np.abs(x))


class Encoding:
    """Where each column stands in an encoded row, and how it gets there."""

    def __init__(self, numbers: dict[str, dict], texts: dict[str, dict]):
        self.numbers, self.texts = numbers, texts
        self.blocks, end = {}, 1  # the first place always holds a one
        for c in [*numbers, *texts]:
            width = 2 if c in numbers else len(texts[c]["levels"])
            self.blocks[c] = slice(end, end + width)
            end += width
        self.width = end

    def number(self, c: str, values: np.ndarray) -> np.ndarray:
        s = self.numbers[c]
        return np.column_stack([(values - s["mean"]) / s["std"], (_log(values) - s["log_mean"]) / s["log_std"]])

    def text(self, c: str, places: np.ndarray) -> np.ndarray:
        shares = np.array(self.texts[c]["shares"])
        return (places[:, None] == np.arange(len(shares))) - shares

    def rows(self, pdf: pd.DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Encoded rows with gaps at the columns' means, and where each column has gaps."""
        x = np.zeros((len(pdf), self.width))
        x[:, 0] = 1
        gaps = {c: pdf[c].isna().to_numpy() for c in self.blocks}
        for c, at in self.blocks.items():
            known = ~gaps[c]
            if c in self.numbers:
                x[known, at] = self.number(c, pdf[c].to_numpy(float)[known])
            else:
                x[known, at] = self.text(c, pd.Index(self.texts[c]["levels"]).get_indexer(pdf[c][known]))
        return x, gaps

    def filled(self, x: np.ndarray, gaps: dict[str, np.ndarray], weights: dict[str, np.ndarray]
               ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The rows after one more round, and the values (or levels' places) put into each column's gaps."""
        after, values = x.copy(), {}
        for c, at in self.blocks.items():
            if not gaps[c].any():
                continue
            guess = x[gaps[c]] @ weights[c]
            if c in self.numbers:
                s = self.numbers[c]
                values[c] = np.clip(guess[:, 0] * s["std"] + s["mean"], s["low"], s["high"])
                after[gaps[c], at] = self.number(c, values[c])
            else:
                values[c] = (guess + self.texts[c]["shares"]).argmax(axis=1)
                after[gaps[c], at] = self.text(c, values[c])
        return after, values


def _solve(products: np.ndarray, at: slice, number: bool) -> np.ndarray:
    """Weights that predict the block ``at`` (of numbers, the value alone) from the other places of a row."""
    others = np.ones(len(products), dtype=bool)
    others[at] = False
    goal = slice(at.start, at.start + 1) if number else at
    penalty = np.eye(others.sum()) * (RIDGE * products[0, 0] + 1e-9)
    weights = np.zeros((len(products), goal.stop - goal.start))
    weights[others] = np.linalg.solve(products[np.ix_(others, others)] + penalty, products[others, goal])
    return weights


class CompletionModel(FittedModel):
    """Fills gaps by the regressions of each round in turn; known values stay.

    A column without any known training value keeps its gaps.
    """

    def _plain(self) -> list[Column]:
        return [*[F.col(c).cast("double").alias(c) for c in self.params["numbers"]],
                *[F.col(c) for c in self.params["texts"]]]

    def _rounds(self, encoding: Encoding) -> list[dict[str, np.ndarray]]:
        return [{c: np.array(w).reshape(encoding.width, -1) for c, w in r.items()} for r in self.params["rounds"]]

    def transform(self, df: DataFrame) -> DataFrame:
        encoding = Encoding(self.params["numbers"], self.params["texts"])
        rounds, texts = self._rounds(encoding), self.params["texts"]
        if not encoding.blocks:
            return df

        @F.pandas_udf(", ".join(f"`{c}` {'string' if c in texts else 'double'}" for c in encoding.blocks))
        def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                x, gaps = encoding.rows(pdf)
                values = {}
                for weights in rounds:
                    x, values = encoding.filled(x, gaps, weights)
                out = pd.DataFrame({c: np.full(len(pdf), None if c in texts else np.nan) for c in encoding.blocks})
                for c, v in values.items():
                    out.loc[gaps[c], c] = np.array(texts[c]["levels"], dtype=object)[v] if c in texts else v
                yield out

        types = dict(df.dtypes)
        # Whole numbers are rounded, not cut.
        value = lambda c: F.round(F.col(f"_fill.{c}")) if types[c] in ("int", "bigint") else F.col(f"_fill.{c}")
        return df.withColumn("_fill", fill(F.struct(*self._plain()))).withColumns(
            {c: F.coalesce(F.col(c), value(c).cast(types[c])) for c in encoding.blocks}).drop("_fill")


MODEL_CLASSES[CompletionModel.__name__] = CompletionModel


def fit_completion(train: DataFrame, columns: Sequence[str], max_rounds: int = 10, settled: float = 0.01
                   ) -> CompletionModel:
    """Learns to fill gaps in any of ``columns`` from the others.

    Rounds end once filled training values move by less than ``settled``
    standard deviations on average (a changed text counts as one).
    """
    types = dict(train.dtypes)
    texts = _levels(train, [c for c in columns if types[c] == "string"])
    model = CompletionModel({"numbers": _scales(train, [c for c in columns if types[c] != "string"]), "texts": texts,
                             "rounds": []})
    encoding = Encoding(model.params["numbers"], texts)
    if not encoding.blocks:
        return model
    missing = train.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in encoding.blocks]).first()
    # A regression learns from rows that know its column; columns without gaps share their sums.
    gappy = [c for c in encoding.blocks if missing[c]]
    for _ in range(max_rounds):
        products, moved = _products(train.select(*model._plain()), encoding, model._rounds(encoding), gappy)
        if moved is not None and moved < settled:
            break
        model.params["rounds"].append({
            c: _solve(products[c if missing[c] else ""], at, c in encoding.numbers).ravel().tolist()
            for c, at in encoding.blocks.items()})
        if not gappy:
            break
    return model


def _products(rows: DataFrame, encoding: Encoding, rounds: list[dict[str, np.ndarray]], gappy: list[str]
              ) -> tuple[dict[str, np.ndarray], float | None]:
    """Sums of products of the filled rows: of all ('') and of those that know each column with gaps.

    Also how far the last of at least two rounds moved the filled values on average.
    """
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {c: np.zeros((encoding.width, encoding.width)) for c in ["", *gappy]}
        moved = np.zeros(encoding.width)
        for pdf in batches:
            x, gaps = encoding.rows(pdf)
            before = {}
            for weights in rounds:
                last, (x, before) = before, encoding.filled(x, gaps, weights)
            for c, v in before.items():
                if c in last:
                    step = v != last[c] if c in encoding.texts else np.abs(v - last[c]) / encoding.numbers[c]["std"]
                    moved[:2] += step.sum(), len(v)
            for c in sums:
                known = x if c == "" else x[~gaps[c]]
                sums[c] += known.T @ known
        yield pd.DataFrame([(c, i, row) for c, s in sums.items() for i, row in enumerate(s)] + [("moved", -1, moved)],
                           columns=["part", "place", "sums"])

    total = rows.mapInPandas(collect, "part string, place int, sums array<double>").groupBy("part", "place").agg(
        Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    products = {c: np.zeros((encoding.width, encoding.width)) for c in ["", *gappy]}
    moved = None
    for r in total:
        if r.place >= 0:
            products[r.part][r.place] = r.sums.toArray()
        elif r.sums[1] > 0:
            moved = r.sums[0] / r.sums[1]
    return products, moved


def _scales(train: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Mean, spread and range of each numeric column with a known value."""
    def stats(c: str) -> Column:
        x = F.col(c).cast("double")
        log = F.signum(x) * F.log1p(F.abs(x))
        return F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"), F.min(x).alias("low"), F.max(x).alias("high"),
                        F.avg(log).alias("log_mean"), F.stddev_pop(log).alias("log_std")).alias(c)

    found = train.agg(F.lit(0), *[stats(c) for c in columns]).first()
    return {c: {k: v or (1.0 if k.endswith("std") else 0.0) for k, v in found[c].asDict().items()}
            for c in columns if found[c]["mean"] is not None}


def _levels(train: DataFrame, columns: list[str]) -> dict[str, dict]:
    """The most frequent levels of each text column with their shares of its known values."""
    if not columns:
        return {}
    cells = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns]))
                         .alias("cell")).select("cell.*").where("level IS NOT NULL")
    counts = cells.groupBy("column", "level").count()
    rank = F.row_number().over(Window.partitionBy("column").orderBy(F.desc("count"), "level"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("column"))
    top = counts.select("column", "level", share.alias("share"), rank.alias("rank")).where(F.col("rank") <= MAX_LEVELS)
    levels: dict[str, dict] = {}
    for r in top.orderBy("column", "rank").collect():
        level = levels.setdefault(r.column, {"levels": [], "shares": []})
        level["levels"].append(r.level)
        level["shares"].append(r.share)
    return levels
