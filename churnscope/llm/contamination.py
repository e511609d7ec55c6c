"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of 13 words (a shorter item is one
window). Words are ordered by how often the documents use them. A document can
only hold a window if it holds the window's rarest word, so that word is the
one needed join token: each document word is looked up among these few tokens,
the token's place in the window bounds where the window would start and end,
and only then is the whole window compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.words import fold
from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage
from churnscope.sources.tables import table_path

WINDOW = 13
#: A document is contaminated when at least one word in this many is part of a benchmark passage.
SHARE = 20
#: Windows held in memory at a time; larger benchmarks take several passes over the documents.
BLOCK = 200_000
#: Everything in ASCII but letters and digits parts words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Words in the text's own case; an empty string may stand at either end."""
    return F.split(F.coalesce(text, F.lit("")), GAP, -1)


def real_size(words: Column) -> Column:
    """Number of words in what ``split_words`` returns."""
    last = (F.size(words) > 1) & (F.element_at(words, -1) == "")
    return F.size(words) - (F.element_at(words, 1) == "").cast("int") - last.cast("int")


def item_windows(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """Distinct windows of all items: words, text and the items that hold them."""
    words = items.select(F.col(item).cast("string").alias("_item"),
                         F.filter(split_words(fold(F.col(text))), lambda w: w != "").alias("_all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_all") - (width - 1)))
    cut = words.where(F.size("_all") > 0).select(
        "_item", F.explode(F.transform(starts, lambda s: F.slice("_all", s, width))).alias("_words"))
    return cut.groupBy("_words").agg(F.collect_set("_item").alias("_items"))


def anchored(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Windows with their rarest word in the documents and its place in the window."""
    vocabulary = windows.select(F.explode("_words").alias("_word")).distinct().withColumn("_token", F.lower("_word"))
    tokens = vocabulary.select("_token").distinct()
    used = (docs.select(F.explode(split_words(F.col(text))).alias("_word")).select(F.lower("_word").alias("_token"))
            .join(bounded_broadcast(tokens), "_token").groupBy("_token").agg(F.count(F.lit(1)).alias("_uses")))
    placed = windows.withColumn("_window", F.array_join("_words", " ")).select(
        "_window", "_items", F.size("_words").alias("_length"), F.posexplode("_words").alias("_place", "_word"))
    rare = (placed.withColumn("_token", F.lower("_word")).join(used, "_token", "left")
            .groupBy("_window").agg(
                F.min_by(F.struct("_token", "_place", "_items", "_length"),
                         F.struct(F.coalesce("_uses", F.lit(0)), "_token", "_place")).alias("_a")))
    return rare.select("_window", "_a.*")


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", width: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Every occurrence of an item's window: key, first word, word after the last, items.

    Null or wordless texts and items match nothing. Items with equal text are
    all named. Words are compared with A-Z lower-cased.
    """
    windows = cut_lineage(item_windows(items, item, item_text, width))
    anchors = cut_lineage(anchored(windows, docs, text))
    blocks = max(1, -(-anchors.count() // block))
    words = docs.select(F.col(key).alias("_key"), split_words(F.col(text)).alias("_words"))
    each = words.select("_key", "_words", F.posexplode("_words").alias("_at", "_word"))
    start = F.col("_at") - F.col("_place")
    found = None
    for b in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("_window"), F.lit(blocks)) == b) if blocks > 1 else anchors
        fits = (start >= 0) & (start + F.col("_length") <= F.size("_words"))
        same = fold(F.array_join(F.slice("_words", start + 1, F.col("_length")), " ")) == F.col("_window")
        hits = each.join(F.broadcast(part), (F.lower("_word") == F.col("_token")) & fits & same).select(
            F.col("_key").alias(key), start.alias("first"), (start + F.col("_length")).alias("last"),
            F.col("_items").alias("items"))
        found = hits if found is None else found.unionAll(hits)
    return found


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", width: int = WINDOW, share: int = SHARE) -> DataFrame:
    """Per row: words, words inside benchmark windows, the items found, and the verdict.

    ``contaminated`` holds when such words are at least one in ``share``. Rows
    with equal keys are judged by their passages together.
    """
    passages = find_passages(docs, items, key, text, item, item_text, width)
    # Passages overlap: each adds only the words after the furthest end so far.
    reached = F.max("last").over(Window.partitionBy(key).orderBy("first", "last")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.coalesce(reached, F.lit(0))))
    hit = passages.withColumn("_new", fresh).groupBy(F.col(key).alias("_hit_key")).agg(
        F.sum("_new").alias("_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("_items"))
    rows = docs.select(F.col(key).alias("_row_key"), real_size(split_words(F.col(text))).cast("long").alias("n_words"))
    n_hit = F.coalesce("_hit", F.lit(0)).cast("long")
    return rows.join(hit, F.col("_row_key").eqNullSafe(F.col("_hit_key")), "left").select(
        F.col("_row_key").alias(key), "n_words", n_hit.alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document judged against the benchmark."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
