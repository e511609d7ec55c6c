"""Quality of a probability score against a 0/1 label.

Every function takes any frame with a score and a label column, so the
same code evaluates a model's probabilities or a formula score. Counts at
thresholds are single aggregations; curves aggregate to one row per
distinct score first and then use bucketed running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.ranking import attach_row, running_totals

EPS = 1e-7


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion(df: DataFrame, thresholds: Sequence[float] = (0.4, 0.5, 0.6), score: str = "score",
              label: str = "label") -> DataFrame:
    """tn, fp, fn, tp per threshold; predicted positive when score > t."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col(score) > F.lit(float(t))
        pos = F.col(label) == 1
        aggs += [F.count_if(~pred & ~pos).alias(f"tn{i}"), F.count_if(pred & ~pos).alias(f"fp{i}"),
                 F.count_if(~pred & pos).alias(f"fn{i}"), F.count_if(pred & pos).alias(f"tp{i}")]
    one = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                             *[F.col(f"{k}{i}").cast("long").alias(k) for k in ("tn", "fp", "fn", "tp")])
                    for i, t in enumerate(thresholds)])
    return one.select(F.explode(arr).alias("r")).select("r.*")


def classification_report(df: DataFrame, threshold: float = 0.5, score: str = "score",
                          label: str = "label") -> DataFrame:
    """Precision, recall, F1 and support for classes '0' and '1', accuracy, and
    macro and weighted averages; ratios with a zero denominator are 0."""
    c = confusion(df, [threshold], score, label)
    tn, fp, fn, tp = (F.col(k) for k in ("tn", "fp", "fn", "tp"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    s0, s1 = (tn + fp).cast("long"), (tp + fn).cast("long")
    n = s0 + s1
    acc = _ratio(tp + tn, n)

    def f1(p, r):
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    def w(a, b):
        return _ratio(a * s0 + b * s1, n)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1(p0, r0), f1(p1, r1)), n),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def score_counts(df: DataFrame, group_cols: Sequence[str] = (), score: str = "score",
                 label: str = "label") -> DataFrame:
    """One row per group and distinct score: positives and negatives."""
    return df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"))


def _curve_base(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    counts = score_counts(df, group_cols, score, label)
    cum = running_totals(counts, group_cols, "score", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals), list(group_cols)) if group_cols else attach_row(cum, totals)


def auc_by_group(df: DataFrame, group_cols: Sequence[str] = (), score: str = "score",
                 label: str = "label") -> DataFrame:
    """ROC AUC per group: the chance that a positive outscores a negative,
    ties counting half (equal to the trapezoid area of the ROC curve)."""
    base = _curve_base(df, group_cols, score, label)
    above = F.col("cum_pos") - F.col("pos")
    return base.groupBy(*group_cols).agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_u"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    ).select(*group_cols, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                 F.col("_u") / (F.col("P") * F.col("N"))).alias("roc_auc"))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """TPR and FPR of predicting positive when score >= s, for every distinct
    score s, plus a first row (null, 0, 0); ``roc_auc`` repeated on all rows."""
    base = _curve_base(df, [], score, label)
    auc = auc_by_group(df, [], score, label)
    points = base.select(
        F.col("score").cast("double").alias("score"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"))
    origin = auc.select(F.lit(None).cast("double").alias("score"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    return attach_row(points.unionByName(origin), auc).select("score", "tpr", "fpr", "roc_auc")


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score threshold (score >= s) and
    the step-wise area (average precision)."""
    base = _curve_base(df, [], score, label)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P"))
    points = base.select(F.col("score").cast("double").alias("score"), precision.alias("precision"),
                         recall.alias("recall"), "pos", "P")
    area = points.agg(F.sum(F.col("pos") / F.col("P") * F.col("precision")).alias("_a"),
                      F.first("P").alias("_P")).select(F.when(F.col("_P") > 0, F.col("_a")).alias("pr_auc"))
    return attach_row(points, area).select("score", "precision", "recall", "pr_auc")


def binary_metrics(df: DataFrame, threshold: float = 0.5, score: str = "score", label: str = "label") -> DataFrame:
    """One-row summary: log loss, Brier score, counts, accuracy, precision,
    recall, F1, ROC AUC and PR AUC."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label).cast("double")
    pred = F.col(score) > F.lit(threshold)
    pos = F.col(label) == 1
    one = df.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(F.pow(F.col(score).cast("double") - y, 2)).alias("brier"),
        F.count_if(~pred & ~pos).cast("long").alias("tn"), F.count_if(pred & ~pos).cast("long").alias("fp"),
        F.count_if(~pred & pos).cast("long").alias("fn"), F.count_if(pred & pos).cast("long").alias("tp"),
    )
    tn, fp, fn, tp = (F.col(k) for k in ("tn", "fp", "fn", "tp"))
    prec, rec = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    summary = one.select(
        "log_loss", "brier", "tn", "fp", "fn", "tp",
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"), prec.alias("precision"), rec.alias("recall"),
        F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec)).alias("f1"))
    auc = auc_by_group(df, [], score, label)
    ap = pr_curve(df, score, label).select("pr_auc").limit(1)
    ap = ap.unionByName(auc.select(F.lit(None).cast("double").alias("pr_auc"))).agg(F.max("pr_auc").alias("pr_auc"))
    return attach_row(attach_row(summary, auc), ap)


def threshold_sweep(df: DataFrame, lo: float = 0.4, hi: float = 0.7, n: int = 100, score: str = "score",
                    label: str = "label") -> DataFrame:
    """Balanced accuracy (positives weighted neg/pos), recall, precision and F1
    at ``n`` thresholds between ``lo`` and ``hi``, ranked by balanced accuracy.

    Scores are reduced to distinct values, then each distinct value meets the
    fixed threshold list, so the work is distinct scores x n.
    """
    counts = score_counts(df, [], score, label)
    spark = df.sparkSession
    ts = spark.range(n).select(F.col("id").cast("int").alias("i"),
                               (F.lit(lo) + F.lit(hi - lo) * F.col("id") / F.lit(n - 1)).alias("threshold"))
    hits = counts.join(F.broadcast(ts), F.col("score") > F.col("threshold"), "right").groupBy("i", "threshold").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("neg"), F.lit(0)).alias("fp"))
    totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    m = attach_row(hits, totals)
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    recall, precision = _ratio(tp, P), _ratio(tp, tp + fp)
    tnr = _ratio(N - fp, N)
    out = m.select(
        "threshold", ((recall + tnr) / 2).alias("balanced_accuracy"), recall.alias("recall"),
        precision.alias("precision"),
        F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall)).alias("f1"))
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("balanced_accuracy"), F.asc("threshold"))))


def error_bands(df: DataFrame, edges=(0.4, 0.7), threshold: float = 0.5, score: str = "score",
                label: str = "label") -> DataFrame:
    """Error rate per confidence band: low (< lo), uncertain (lo..hi), high (> hi)."""
    s = F.col(score)
    band = F.when(s < edges[0], "low").when(s <= edges[1], "uncertain").otherwise("high")
    missed = (s > threshold).cast("int") != F.col(label)
    return df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(missed).cast("long").alias("missed")
    ).withColumn("error_rate", F.col("missed") / F.col("rows"))


def segment_calibration(df: DataFrame, segment: str, threshold: float = 0.5, score: str = "score",
                        label: str = "label") -> DataFrame:
    """Per segment: rows, misclassified rows, mean score and actual rate."""
    missed = (F.col(score) > threshold).cast("int") != F.col(label)
    return df.groupBy(F.col(segment).cast("string").alias("segment")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(missed).cast("long").alias("missed"),
        F.avg(F.col(score).cast("double")).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("churn_rate"))


def compare_models(df: DataFrame, group_cols: Sequence[str] = ("model", "split"), threshold: float = 0.5,
                   score: str = "score", label: str = "label") -> DataFrame:
    """rows, accuracy, F1, ROC AUC and log loss per model and split."""
    group_cols = list(group_cols)
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col(label).cast("double")
    pred = F.col(score) > F.lit(threshold)
    pos = F.col(label) == 1
    stats = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(pred == pos).alias("_right"), F.count_if(pred & pos).alias("_tp"),
        F.count_if(pred & ~pos).alias("_fp"), F.count_if(~pred & pos).alias("_fn"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
    tp, fp, fn = F.col("_tp"), F.col("_fp"), F.col("_fn")
    f1 = _ratio(2 * tp, 2 * tp + fp + fn)
    auc = auc_by_group(df, group_cols, score, label)
    return stats.join(auc, group_cols, "left").select(
        *group_cols, "rows", _ratio(F.col("_right"), F.col("rows")).alias("accuracy"), f1.alias("f1"),
        "roc_auc", "log_loss")


def imputation_error(df: DataFrame, truth: str, methods: dict[str, str], bands) -> DataFrame:
    """RMSE and MAE of imputed against true values per method and band of the
    true value, plus the band 'all', in one aggregation. ``bands`` is a list
    of (name, predicate on the truth column)."""
    band = None
    for name, pred in bands:
        band = F.when(pred, F.lit(name)) if band is None else band.when(pred, F.lit(name))
    per_row = F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(c).cast("double").alias("imputed")) for m, c in methods.items()]))
    long = df.select(F.col(truth).cast("double").alias("_truth"), band.alias("_band"), per_row.alias("m")).select(
        "_truth", "m.method", "m.imputed", F.explode(F.array("_band", F.lit("all"))).alias("band"))
    err = F.col("imputed") - F.col("_truth")
    return long.filter(F.col("band").isNotNull()).groupBy("method", "band").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))
