"""From raw documents to packed training tokens, in five stages.

Each stage takes the documents that the stage before it kept, and is written as
Parquet before the next one reads it: no stage is computed twice, and a lost
executor costs one stage at most.

Ids may be missing or shared by several documents, so stages decide by row: the
first one numbers the rows it keeps, and the number is stored with them until
mixing has repeated rows. All stages but the last also return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.compression import THRESHOLD, fit_on_labels, quality_score
from churnscope.llm.contamination import contamination
from churnscope.llm.mixing import plan_mix
from churnscope.llm.near_duplicates import near_duplicates
from churnscope.llm.tokenizing import packed_corpus
from churnscope.llm.words import word_count
from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage, work_dir
from churnscope.sources.tables import table_path


#: Column with the unique number of a row.
ROW = "row_id"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers: the stored ones, or new ones that are materialised so that they stay the same."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose number is in ``dropped``."""
    return docs.join(bounded_broadcast(cut_lineage(dropped.select(ROW))), ROW, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier accepts, numbered."""
    model = fit_on_labels(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality_score(model, F.col("text")) >= THRESHOLD).withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates.

    A document without an id only stays if its whole group has none.
    """
    rows = _numbered(docs)
    others = cut_lineage(near_duplicates(rows, ROW).where(F.col("component_id") != F.col(ROW)).select(ROW, "component_id"))
    # Each group is named after one of its rows, which is not among the others.
    members = others.unionAll(others.select(F.col("component_id").alias(ROW), "component_id").distinct())
    placed = cut_lineage(rows.select(ROW, "doc_id").join(bounded_broadcast(members), ROW))
    first = placed.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("_kept"))
    dropped = placed.join(bounded_broadcast(first), "component_id").where(F.col(ROW) != F.col("_kept"))
    return _without(rows, dropped).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages to speak of."""
    rows = _numbered(docs)
    judged = contamination(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), ROW)
    return _without(rows, judged.where("contaminated")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, without row numbers: those of repeated rows are no longer unique."""
    rows = _numbered(docs)
    taken = plan_mix(rows, word_count(F.col("text")), ROW).where("copies > 0").select(ROW, F.col("copies").alias("_copies"))
    return rows.join(taken, ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(
        [c for c in docs.columns if c != ROW])


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, listed by document."""
    return packed_corpus(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("tokens", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result lists the packed documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus_{name}", sf_dir)
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
