"""Robust locally weighted regression (Cleveland, 1979) of a per-value rate.

The data is first reduced on the cluster to one row for each short stretch of
the feature's range, so the fit, which runs in one pandas task, sees a table
of bounded size whatever the number of rows and values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowess(x: np.ndarray, y: np.ndarray, frac: float = 2 / 3, iterations: int = 3) -> np.ndarray:
    """Fitted values at ``x``: tricube-weighted local lines over the
    ceil(frac x n) nearest points, then ``iterations`` bisquare reweightings."""
    n = len(x)
    if n == 0:
        return np.array([])
    k = min(n, max(2, int(np.ceil(frac * n))))
    robust = np.ones(n)
    fitted = np.array(y, dtype=float)
    for _ in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            h = np.sort(d)[k - 1]
            w = np.clip(1 - (d / h) ** 3, 0, None) ** 3 if h > 0 else (d == 0).astype(float)
            w = w * robust
            sw = w.sum()
            if sw <= 0:
                fitted[i] = y[i]
                continue
            mx, my = (w * x).sum() / sw, (w * y).sum() / sw
            var = (w * (x - mx) ** 2).sum()
            slope = (w * (x - mx) * (y - my)).sum() / var if var > 0 else 0.0
            fitted[i] = my + slope * (x[i] - mx)
        resid = y - fitted
        s = np.median(np.abs(resid))
        if s == 0:
            break
        u = resid / (6 * s)
        robust = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)
    return fitted


def rate_trend(df: DataFrame, column: str, target: str = "target", points: int = 1000,
               frac: float = 2 / 3, iterations: int = 3) -> DataFrame:
    """(x, customers, churn_rate, smoothed), at most one row for each of ``points`` equal stretches of the range.

    ``x`` is the mean of a stretch's values, so values further apart than a
    stretch stand for themselves. Rates are unweighted by customers in the fit.
    """
    data = df.filter(F.col(column).isNotNull()).withColumn("_x", F.col(column).cast("double"))
    low, high = data.agg(F.min("_x"), F.max("_x")).first()
    width = ((high - low) / points if low is not None else 0) or 1.0
    stretch = F.least(F.floor((F.col("_x") - F.lit(low)) / F.lit(width)), F.lit(points - 1))
    rates = data.groupBy(stretch.alias("_stretch")).agg(
        F.avg("_x").alias("x"), F.count(F.lit(1)).alias("customers"), F.avg(F.col(target).cast("double")).alias("churn_rate"))

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x")
        out = pdf[["x", "customers", "churn_rate"]].copy()
        out["smoothed"] = lowess(pdf["x"].to_numpy(float), pdf["churn_rate"].to_numpy(float), frac, iterations)
        return out

    # A group of ``points`` rows at most.
    return rates.drop("_stretch").withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
        smooth, "x double, customers bigint, churn_rate double, smoothed double")
