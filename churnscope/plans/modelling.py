"""Model jobs: modelling table, training, cross-validation, final model,
batch and stream scoring, and the latest-score table.

Every fit learns from training rows only. The final model is saved with
its preprocessing under the shared work folder and reloaded for scoring.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cleaning, evaluation, features, models, sampling
from churnscope.operators.publishing import ModelStore
from churnscope.plans import ingest
from churnscope.plans.features import prepared
from churnscope.plans.inbox import INBOX, inbox_schema
from churnscope.plans.views import census_income, full
from churnscope.session import cut_lineage, work_dir
from churnscope.streaming.inbox import InboxStream, upsert_latest


def modelling_frame(spark: SparkSession, data_dir: str, mask_rate: float = 0.2) -> DataFrame:
    """Cohort feature rows with ``split``, ``age_NA`` masked for a fifth of
    customers (``masked`` marks hidden known ages) and the raw ``age``."""
    data = prepared(spark, data_dir)
    return sampling.mask_values(data, "age", mask_rate, out="age_NA")


def with_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    return sampling.stratified_folds(rows, k=k)


def build_modelling_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads typed sources and the income table, then writes the modelling
    table partitioned by split (rerun replaces it) and returns it."""
    root = out_dir or work_dir(spark, "modelling", data_dir)
    ingest.load_source_tables(spark, data_dir, f"{root}/typed")
    census_income(spark, data_dir, f"{root}/income")
    frame = modelling_frame(spark, data_dir).drop("age")
    lead = ["customer_id", "split", "target", "age_NA", "masked"]
    table = frame.select(*lead, *[c for c in frame.columns if c not in lead])
    table.write.mode("overwrite").partitionBy("split").parquet(f"{root}/table")
    written = spark.read.parquet(f"{root}/table")
    return written.select(*lead, *[c for c in written.columns if c not in lead])


def _auc_by_split(scored: DataFrame) -> DataFrame:
    rows = scored.groupBy("split").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    auc = evaluation.auc_by_group(scored.withColumnRenamed("probability", "score").withColumnRenamed("target", "label"),
                                  ["split"])
    return rows.join(auc, "split")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted boosted trees on the train split; AUC on train and dev."""
    data = modelling_frame(spark, data_dir)
    train = cut_lineage(with_folds(data.filter(F.col("split") == "train")))
    model = models.train_classifier(train)
    # Written once: the curve behind roc_auc reads the scores several times.
    scored = cut_lineage(model.score(data.filter(F.col("split").isin("train", "dev"))))
    return _auc_by_split(scored).select("split", "rows", "roc_auc")


def cross_validate_auc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per fold: preprocessing and classifier fitted on the other folds, AUC
    on the held-out fold; fold -1 holds the mean AUC over all rows."""
    data = modelling_frame(spark, data_dir)
    train = cut_lineage(with_folds(data.filter(F.col("split") == "train"), k))

    def judge(fold: int) -> tuple:
        model = models.train_classifier(train.filter(F.col("fold") != fold))
        held = cut_lineage(model.score(train.filter(F.col("fold") == fold)))
        return fold, held.count(), evaluation.auc_by_group(held, score="probability", label="target").first()["roc_auc"]

    # A fit is a long row of short jobs, which leave most of a cluster idle: the folds are fitted at the same time.
    with ThreadPoolExecutor(k) as pool:
        results = list(pool.map(inheritable_thread_target(spark)(judge), range(k)))
    aucs = [a for _, _, a in results if a is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    rows = results + [(-1, sum(n for _, n, _ in results), mean)]
    return spark.createDataFrame(rows, "fold int, rows bigint, roc_auc double")


def model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """Where the final models of ``data_dir`` are kept."""
    return ModelStore(spark, work_dir(spark, "churn_model", data_dir))


def model_path(spark: SparkSession, data_dir: str) -> str | None:
    """Folder of the final model, or None before the first fit."""
    return model_store(spark, data_dir).published()


def save_and_publish(model: models.ChurnModel, store: ModelStore) -> str:
    path = store.new_version()
    model.save(path)
    store.publish(path)
    return path


def fit_final_model(spark: SparkSession, data_dir: str) -> models.ChurnModel:
    """Preprocessing and weighted classifier fitted on train + dev, saved."""
    data = modelling_frame(spark, data_dir)
    fit_rows = cut_lineage(with_folds(data.filter(F.col("split").isin("train", "dev"))))
    model = models.train_classifier(fit_rows)
    save_and_publish(model, model_store(spark, data_dir))
    return model


def load_or_fit(spark: SparkSession, data_dir: str) -> models.ChurnModel:
    if model_path(spark, data_dir) is None:
        fit_final_model(spark, data_dir)
    return models.ChurnModel.load(model_path(spark, data_dir))


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and saves the final model, reloads it and scores every cohort customer.

    Ages are hidden for fitting only: scores are those of ``score_batch``."""
    fit_final_model(spark, data_dir)
    model = models.ChurnModel.load(model_path(spark, data_dir))
    scored = model.score(modelling_frame(spark, data_dir, mask_rate=0.0))
    return scored.select("customer_id", "split", "probability", "prediction")


def scoring_rows(view: DataFrame) -> DataFrame:
    """Feature rows for scoring: every row kept, outcomes not needed."""
    return cleaning.prepare_features(view, drop_joined=False)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every customer of demographics with the saved model."""
    model = load_or_fit(spark, data_dir)
    return model.score(scoring_rows(full(spark, data_dir))).select("customer_id", "probability", "prediction")


def _inbox_scorer(model: models.ChurnModel):
    """Scores typed inbox rows; a customer may appear in several rows, so
    rows get a key of their own (materialised, so it is stable)."""
    def score(rows: DataFrame) -> DataFrame:
        keyed = cut_lineage(rows.withColumn("_row_key", F.monotonically_increasing_id().cast("string")))
        as_customers = keyed.drop("customer_id").withColumnRenamed("_row_key", "customer_id")
        scored = model.score(scoring_rows(as_customers)).select(
            F.col("customer_id").alias("_row_key"), "probability", "prediction")
        meta = keyed.select("_row_key", "source_file", "customer_id", "arrived_at", "churn_label")
        return meta.join(scored, "_row_key").drop("_row_key")
    return score


def scored_stream(spark: SparkSession, data_dir: str, on_scores=None, name: str = "scored_inbox") -> InboxStream:
    model = load_or_fit(spark, data_dir)
    stream = InboxStream(spark, work_dir(spark, name, data_dir), scorer=_inbox_scorer(model), on_scores=on_scores,
                         levels=features.ORDINAL_LEVELS)
    stream.run(data_dir, inbox_schema(spark, data_dir), file_glob=f"{INBOX}.parquet")
    return stream


def score_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores each first-landed distinct valid inbox row once."""
    return scored_stream(spark, data_dir).read("scores").select(
        "source_file", "customer_id", "arrived_at", "probability", "prediction")


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score per customer, merged batch by batch from the scoring stream."""
    target = work_dir(spark, "latest_scores", data_dir)

    def merge(scores: DataFrame, afresh: bool) -> None:
        upsert_latest(target, scores.drop("churn_label").withColumnRenamed("arrived_at", "scored_at"), afresh=afresh)

    scored_stream(spark, data_dir, on_scores=merge, name="scored_inbox_latest")
    return spark.read.parquet(target).select("customer_id", "source_file", "scored_at", "probability", "prediction")
