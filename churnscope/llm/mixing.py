"""Mix sources to target weights by systematic sampling.

Every source has a target: its weight's share of all words, but never more
than ``max_repeat`` times the words it has. A document is then expected
``target / source size`` times in the mix. Laying these expectations end to
end within the source and adding one random offset, a document is taken once
for each whole number its stretch crosses, so repeats differ by one at most.

Documents are laid out by size, which keeps the words taken within about one
document of the target. Positions come from counts per (source, size class,
slice): the narrow rows are numbered inside these groups and never meet in one
task, however large a source is. Of a few random offsets, each source keeps the
one whose words come nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import hash_uniform
from churnscope.llm.words import word_count
from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage
from churnscope.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_REPEAT = 3
#: Size classes per doubling of the size.
CLASSES = 8
#: Random offsets tried per source.
OFFSETS = 16
#: Hash slices per source and size class. Positions hang on their number, so it is no setting of the session.
SLICES = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """Target per source from one row per source (``_source``, ``source_size``).

    Sources take ``weights`` in turn, in code-point order, null last. Capping
    a source hands its excess to the others by weight; sources are therefore
    filled in the order in which they reach their caps, and the level that
    the rest settles at is the largest of the running levels.
    """
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(max_repeat))
    order = Window.orderBy(cap / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("_weight").over(after))
    return (weighed.withColumn("_level", level)
            .withColumn("target", F.least(cap, F.col("_weight") * F.max("_level").over(everything)))
            .select("_source", "source_size", "target"))


def plan_mix(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
             weights: Sequence[float] = WEIGHTS, max_repeat: int = MAX_REPEAT, slices: int = SLICES
             ) -> DataFrame:
    """How often to take each document: key, size, source_size, target, copies.

    One row per input row. Documents of size 0 carry nothing and are taken 0
    times; rows with a null source form a source of their own; rows with equal
    or null keys are laid out by size, and those of equal size are alike. The offset and the order within a source hang on the source and the
    key alone, so reruns agree. An empty table gives an empty plan.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"), size.alias("size"))
    # Sizes take a pass over the texts: they are kept, the texts are not read again.
    rows = cut_lineage(rows).withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1.0) * CLASSES).cast("int"),
        "_slice": F.pmod(F.xxhash64("_key"), F.lit(slices)).cast("int"),
    })
    groups = rows.groupBy("_source", "_class", "_slice").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size"))
    targets = source_targets(groups.groupBy("_source").agg(F.sum("_size").alias("source_size")), weights, max_repeat)
    earlier = (Window.partitionBy("_source").orderBy("_class", "_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    filled = F.col("_class") > 0
    offsets = groups.select(
        "_source", "_class", "_slice",
        F.coalesce(F.sum(F.when(filled, F.col("_rows"))).over(earlier), F.lit(0)).alias("_offset"))
    offsets = offsets.alias("o").join(targets.alias("t"), F.col("o._source").eqNullSafe(F.col("t._source"))).select(
        "o.*", "source_size", "target")
    local = Window.partitionBy("_source", "_class", "_slice").orderBy("_key", "size")
    numbered = rows.withColumn("_row", F.row_number().over(local) - 1)
    joined = numbered.alias("n").join(
        offsets.alias("o"),
        F.col("n._source").eqNullSafe(F.col("o._source")) & (F.col("n._class") == F.col("o._class"))
        & (F.col("n._slice") == F.col("o._slice")))
    placed = cut_lineage(joined.select(
        "_key", "n._source", "size", "source_size", "target", (F.col("_offset") + F.col("_row")).alias("_place")))
    expected = F.col("target") / F.col("source_size")

    def copies(offset: Column) -> Column:
        crossed = F.floor(offset + (F.col("_place") + 1) * expected) - F.floor(offset + F.col("_place") * expected)
        return F.when(F.col("size") > 0, F.least(crossed, F.ceil(expected))).otherwise(0).cast("int")

    # Multiples of 2^-16, so that adding them to whole numbers stays exact.
    offsets = [F.floor(hash_uniform(f"mix{n}", F.coalesce(F.col("_source"), F.lit(""))) * 65536) / 65536
               for n in range(OFFSETS)]
    missed = [F.struct(F.abs(F.sum(F.col("size") * copies(o)) - F.first("target")).alias("by"),
                       F.first(o).alias("offset")) for o in offsets]
    chosen = placed.groupBy("_source").agg(F.least(*missed)["offset"].alias("_chosen"))
    return placed.alias("p").join(bounded_broadcast(chosen).alias("c"), F.col("p._source").eqNullSafe(F.col("c._source"))
                                  ).select(F.col("_key").alias(key), "size", "source_size", "target",
                                           copies(F.col("_chosen")).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by words: what it takes of each document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    plan = plan_mix(docs, word_count(F.col("text")))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")
