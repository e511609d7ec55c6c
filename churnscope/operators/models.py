"""Churn classifiers: preprocessing, training, scoring and persistence.

``fit_preprocessor`` learns every statistic from training rows only and
returns a ``PreprocessorModel`` whose state is small JSON parameters, Parquet
tables (kept cities, target encodings, income donors, training coordinates)
and two forests (ages, anomalies). The
classifier is a Spark ML ``GBTClassifier`` weighted by the class balance;
``ChurnModel`` saves both in one folder and reloads them unchanged.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import hash_uniform, is_yes
from churnscope.operators import features, geo
from churnscope.operators.anomaly import IsolationForestModel, grow_isolation_forest, with_scores
from churnscope.operators.donors import nearest_donors
from churnscope.operators.features import FittedModel, MedianModel, TargetEncoderModel
from churnscope.session import cut_lineage

TARGET_ENCODED = ["city", "offer", "internet_type"]
NUMERIC_INPUTS = [
    "tenure_months", "cltv", "avg_monthly_gb_download", "monthly_charge", "latitude", "longitude", "n_refferals",
    "total_charges", "total_refunds", "total_long_dist_charges", "number_of_dependents", "total_extra_data_charges",
    "zip_population",
]
ONE_HOT = "payment_method"
# What an age is predicted from.
AGE_INPUTS = ["senior", "avg_monthly_gb_download", "monthly_charge", "internet_type", "dependents"]
AGE_BINS = 6
# Model input columns, in order; the levels of ONE_HOT and the anomaly flag follow.
FEATURES = [
    "internet_type", "dependents", "reffered_friend", "premium_support", "multiple_lines", "online_security",
    "online_backup", "device_prot_plan", "streaming_tv", "streaming_movies", "paperless_billing", "contract",
    "tenure_months", "cltv", "missing_age_NA", "missing_median_income", "refund_present", "city", "offer",
    "age_NA", "premium_services", "avg_monthly_gb_download", "monthly_charge", "latitude", "longitude",
    "median_income", "n_refferals", "total_charges", "total_refunds", "total_long_dist_charges",
    "neighbors_within_10km", "number_of_dependents", "total_extra_data_charges", "zip_population",
]
FLAG = "outlier_label"
PREMIUM_SERVICES = ["online_security", "online_backup", "device_prot_plan", "premium_support"]


class PreprocessorModel:
    """Fitted preprocessing: raw feature rows to the numeric model inputs.

    In order: rare cities grouped, training neighbours counted, gaps and refunds
    flagged, categories encoded, incomes filled from the nearest donors, ages
    predicted and binned, anomalies flagged and, where asked for, all inputs
    scaled. Rows never influence each other or the fitted state.
    """

    def __init__(self, parts: dict[str, FittedModel], params: dict, reference_points: DataFrame,
                 ages: RandomForestRegressionModel | None, anomalies: IsolationForestModel | None = None):
        self.parts = parts
        self.params = params
        self.reference_points = reference_points
        self.ages = ages
        self.anomalies = anomalies
        # The rows it was fitted on and their unscaled model inputs, which the fit yields anyway.
        self.fitted: tuple[DataFrame, DataFrame] | None = None

    @property
    def inputs(self) -> list[str]:
        """Columns that the anomaly forest sees."""
        return [*FEATURES, *self._levels()]

    @property
    def features(self) -> list[str]:
        """The model inputs, in order."""
        return [*self.inputs, FLAG]

    def _levels(self) -> dict[str, str | None]:
        return {f"{ONE_HOT}_{'missing' if v is None else v}": v for v in self.parts["levels"].params["levels"]}

    def transform(self, df: DataFrame, training: bool = False, scaled: bool = False) -> DataFrame:
        """The model inputs of every row, beside its key and, where present, split, target and fold.

        ``training`` rows must carry ``fold`` and are target-encoded out of fold.
        """
        if training and self.fitted is not None and df is self.fitted[0]:
            x = self.fitted[1]
        else:
            x = self._filled(self._encoded(df, training))
            x = x.withColumn(FLAG, self._flag(self.anomalies.score_column(x)))
        return self.parts["scales"].transform(x) if scaled else x

    def _flag(self, score: Column) -> Column:
        return F.coalesce((score > F.lit(self.anomalies.cutoff)).cast("double"), F.lit(0.0))

    def _encoded(self, df: DataFrame, training: bool) -> DataFrame:
        """All inputs but the anomaly flag; ages and counts of neighbours are missing where they were, incomes are filled."""
        out = df.withColumns({
            "missing_age_NA": F.col("age_NA").isNull().cast("double"),
            "missing_median_income": F.col("median_income").isNull().cast("double"),
            "refund_present": F.when(F.col("total_refunds") > 0, 1.0).otherwise(0.0),
            "premium_services": F.when(sum(is_yes(c) for c in PREMIUM_SERVICES) >= 3, 1.0).otherwise(0.0),
            **{name: F.col(ONE_HOT).eqNullSafe(F.lit(v)).cast("double") for name, v in self._levels().items()},
        })
        out = self.parts["city"].transform(out)
        te: TargetEncoderModel = self.parts["target"]
        out = te.transform_out_of_fold(out) if training else te.transform(out)
        out = features.ordinal_encode(out, {k: v for k, v in features.ORDINAL_LEVELS.items() if k in out.columns},
                                      suffix="_ord")
        out = geo.count_within(out, "latitude", "longitude", self.reference_points, 10.0,
                               name="neighbors_within_10km")
        out = self.parts["income"].transform(out)
        out = self.parts["medians"].transform(out, suffix="_filled")
        cols = {}
        for c in [*self.inputs, "senior"]:
            if c in TARGET_ENCODED:
                cols[c] = F.col(f"{c}_te")
            elif c in features.ORDINAL_LEVELS:
                cols[c] = F.coalesce(F.col(f"{c}_ord").cast("double"), F.lit(-1.0))
            elif f"{c}_filled" in out.columns:
                cols[c] = F.coalesce(F.col(f"{c}_filled"), F.lit(0.0))
            else:
                cols[c] = F.col(c).cast("double")
        keep = [c for c in ("customer_id", "split", "target", "fold") if c in df.columns]
        return out.select(*keep, *[v.alias(k) for k, v in cols.items()])

    def _filled(self, x: DataFrame) -> DataFrame:
        """Missing counts of neighbours set to their median, missing ages predicted, all ages binned."""
        x = x.withColumn("neighbors_within_10km", F.coalesce("neighbors_within_10km", F.lit(self.params["neighbors_median"])))
        known = F.col("age_NA")
        if self.ages is not None:
            x = self.ages.transform(age_assembler().transform(x))
            known = F.coalesce(known, F.greatest(F.lit(AGE_RANGE[0]), F.least(F.lit(AGE_RANGE[1]), F.col("_age"))))
        x = x.withColumn("age_NA", known).drop("_age_inputs", "_age", "senior")
        return self.parts["ages"].transform(x, out="age_NA").withColumn("age_NA", F.coalesce(F.col("age_NA").cast("double"),
                                                                                             F.lit(-1.0)))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        for name, part in self.parts.items():
            part.save(os.path.join(path, name))
        self.reference_points.write.mode("overwrite").parquet(os.path.join(path, "reference_points"))
        if self.ages is not None:
            self.ages.write().overwrite().save(os.path.join(path, "age_forest"))
        self.anomalies.save(os.path.join(path, "anomaly_forest"))
        params = {**self.params, "age_forest": self.ages is not None}
        spark.createDataFrame([(json.dumps(params),)], "p string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "params"))

    @staticmethod
    def load(path: str) -> "PreprocessorModel":
        spark = SparkSession.getActiveSession()
        parts = {n: FittedModel.load(os.path.join(path, n)) for n in PARTS}
        params = json.loads(spark.read.text(os.path.join(path, "params")).first()[0])
        ages = RandomForestRegressionModel.load(os.path.join(path, "age_forest")) if params["age_forest"] else None
        return PreprocessorModel(parts, params, spark.read.parquet(os.path.join(path, "reference_points")), ages,
                                 IsolationForestModel.load(os.path.join(path, "anomaly_forest")))


PARTS = ("city", "target", "levels", "income", "medians", "ages", "scales")
AGE_RANGE = (18.0, 80.0)


def age_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=AGE_INPUTS, outputCol="_age_inputs")


def fit_preprocessor(train: DataFrame, age_trees: int = 50, anomaly_trees: int = 500) -> PreprocessorModel:
    """Learns the preprocessing from training rows (which carry ``fold``)."""
    parts: dict[str, FittedModel] = {
        "city": features.collapse_rare(train, "city", 20),
        "medians": features.MedianImputer(NUMERIC_INPUTS).fit(train),
        "levels": features.one_hot(train, ONE_HOT),
        "income": nearest_donors(train, "latitude", "longitude", "median_income"),
    }
    parts["target"] = features.target_encode(parts["city"].transform(train), TARGET_ENCODED)
    points = cut_lineage(train.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                         .select("latitude", "longitude"))
    prep = PreprocessorModel(parts, {}, points, None)
    # Later steps learn from what the earlier ones return; the training rows pass each of them once.
    x = cut_lineage(prep._encoded(train, training=True))
    prep.params["neighbors_median"] = x.agg(F.percentile("neighbors_within_10km", F.lit(0.5))).first()[0] or 0.0
    known = x.where("age_NA IS NOT NULL")
    if not known.isEmpty():
        prep.ages = RandomForestRegressor(
            featuresCol="_age_inputs", labelCol="age_NA", predictionCol="_age", numTrees=age_trees, maxDepth=10,
            featureSubsetStrategy="all", seed=42).fit(age_assembler().transform(known))
    parts["ages"] = features.quantile_bin(known, "age_NA", AGE_BINS)
    x = cut_lineage(prep._filled(x))
    prep.anomalies = grow_isolation_forest(x, prep.inputs, trees=anomaly_trees)
    x = with_scores(prep.anomalies, x)
    x = x.withColumn(FLAG, prep._flag(F.col("anomaly_score"))).drop("anomaly_score")
    parts["scales"] = features.standard_scale(x, prep.features)
    prep.fitted = train, x
    return prep


def class_weight_column(df: DataFrame, pos_weight: float, label: str = "target") -> DataFrame:
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)))


def positive_weight(train: DataFrame, label: str = "target") -> float:
    """neg / pos of the training rows (1 when a class is empty)."""
    r = train.agg(F.sum(F.col(label)).alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos, n = r["p"] or 0, r["n"] or 0
    return (n - pos) / pos if pos and n > pos else 1.0


class ChurnModel:
    """Preprocessing plus a fitted Spark ML classifier, saved together."""

    def __init__(self, prep: PreprocessorModel, classifier: PipelineModel, scaled: bool = False):
        self.prep = prep
        self.classifier = classifier
        self.scaled = scaled

    def score(self, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
        """(customer_id, probability, prediction) for every input row."""
        x = self.prep.transform(rows, scaled=self.scaled)
        scored = self.classifier.transform(x)
        prob = vector_to_array(F.col("probability"))[1]
        keep = [c for c in ("split", "target") if c in x.columns]
        return scored.select("customer_id", *keep, prob.alias("probability"),
                             (prob > threshold).cast("int").alias("prediction"))

    def save(self, path: str) -> None:
        self.prep.save(os.path.join(path, "preprocessing"))
        self.classifier.write().overwrite().save(os.path.join(path, "classifier"))

    @staticmethod
    def load(path: str) -> "ChurnModel":
        classifier = PipelineModel.load(os.path.join(path, "classifier"))
        # Networks are trained on scaled inputs, trees need none.
        return ChurnModel(PreprocessorModel.load(os.path.join(path, "preprocessing")), classifier,
                          isinstance(classifier.stages[-1], MultilayerPerceptronClassificationModel))


def gbt(max_iter: int = 60, max_depth: int = 4, step_size: float = 0.1, subsampling_rate: float = 0.8,
        seed: int = 42) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="target", weightCol="weight", maxIter=max_iter,
                         maxDepth=max_depth, stepSize=step_size, subsamplingRate=subsampling_rate, seed=seed)


def assembler(prep: PreprocessorModel) -> VectorAssembler:
    return VectorAssembler(inputCols=prep.features, outputCol="features", handleInvalid="keep")


def train_classifier(train: DataFrame, estimator=None, pos_weight: float | None = None,
                     prep: PreprocessorModel | None = None) -> ChurnModel:
    """Fits preprocessing, unless given, and a classifier on ``train`` (rows with ``fold``).

    Trees weight the positive class, networks see it repeated: they know no weights.
    """
    prep = prep or fit_preprocessor(train)
    estimator = estimator or gbt()
    scaled = isinstance(estimator, MultilayerPerceptronClassifier)
    x = cut_lineage(prep.transform(train, training=True, scaled=scaled))
    w = positive_weight(train) if pos_weight is None else pos_weight
    x = oversample_positives(x, w) if scaled else class_weight_column(x, w)
    return ChurnModel(prep, Pipeline(stages=[assembler(prep), estimator]).fit(x), scaled)


def oversample_positives(df: DataFrame, weight: float, key: str = "customer_id") -> DataFrame:
    """Repeats each positive row about ``weight`` times (floor, plus one more
    for a hashed share equal to the fraction), balancing the classes for
    learners without a weight column."""
    whole, frac = math.floor(weight), weight - math.floor(weight)
    extra = (hash_uniform("oversample", F.col(key)) < F.lit(frac)).cast("int")
    reps = F.when(F.col("target") == 1, F.lit(whole) + extra).otherwise(F.lit(1))
    return df.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.greatest(reps, F.lit(1))))).drop("_rep")


def mlp(layers: Sequence[int], seed: int = 42, max_iter: int = 200) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol="features", labelCol="target", layers=list(layers),
                                          seed=seed, maxIter=max_iter)
