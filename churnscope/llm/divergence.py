"""Compare the vocabulary of sources within a language.

Words are counted while the texts are read. What is counted goes to a columnar
table, of which only fixed-width columns (a digest of language and word, and
counts) are shuffled. The words themselves are read for the frequent digests
alone: their smallest and largest word tell digests that stand for several
words, which are then told apart by word, and the words of the result.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.batches import limit_text_batches
from churnscope.llm.words import LOWER, UPPER
from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage, work_dir
from churnscope.sources.tables import table_path

#: A word counts for a language when at least so many of its documents hold it.
DOCUMENTS = 30
#: Terms that a report names for each source.
TOP_TERMS = 50
#: Different words that a task counts before it hands them on, at about 200 bytes each.
COUNTED = 700_000
#: Added to each count, and the scale of shares.
PRIOR, SCALE = 5, 1_000_000_000

# A term is a run of ASCII letters and characters beyond ASCII; everything else parts terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))
_COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; a row without a term for each source met."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = [None, *uses]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *uses.values()], pa.int64()),
                 pa.array([0, *(docs[t] for t in uses)], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            # bytes.translate works on whole texts; a table of UTF-8 bytes does, as these terms end at ASCII only.
            terms = text.encode().translate(_FOLD).split()
            uses, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) > COUNTED:
            yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in ``SCALE``-ths, exact for any count."""
    whole = F.lit(SCALE).cast("decimal(20,0)") * (n + PRIOR).cast("decimal(18,0)")
    return 1 + F.call_function("div", whole, (total + PRIOR * terms).cast("decimal(38,0)"))


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
               documents: int = DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """How far sources of a language are apart, and which terms set a source apart: lang, source, part, item, value, rank.

    A language's terms are those found in at least ``documents`` of its
    documents. In a source, and in a language as a whole, each has the share
    1 + floor(10^9 (n + 5) / (N + 5 V)), n being its uses, N those of all V terms.

    ``part`` 'pair' has every other source of the language, ``value`` the sum of
    the differences of shares over all terms. ``part`` 'term' has the ``top``
    terms that a source uses more than its language does, ``value`` the
    difference. Ranks start at 1 with the largest value, equal ones by item.

    Null texts, languages and sources count as empty. A source without terms
    is compared as one that uses none of them; a language without frequent
    terms has pairs of value 0. An empty table gives no rows.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)))
    digest = F.shiftrightunsigned(F.xxhash64("lang", "term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("lang", "term")
    path = f"{work_dir(spark, 'term_counts')}/{uuid.uuid4().hex}"
    rows.mapInArrow(_count_terms, _COUNTS).withColumn("digest", digest).write.parquet(path)
    counted = spark.read.parquet(path)

    frequent = counted.groupBy("digest").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= documents).select("digest")
    used = counted.where("term IS NOT NULL").join(bounded_broadcast(cut_lineage(frequent)), "digest")
    # Distinct words first: that hashes, while a smallest word is found by sorting.
    word = F.struct("lang", "term")
    names = cut_lineage(used.select("digest", "lang", "term").distinct().groupBy("digest").agg(
        F.min(word).alias("least"), F.max(word).alias("largest")))
    shared = cut_lineage(names.where("least != largest").select("digest", F.lit(True).alias("shared")))
    # A digest that stands for several words is told apart by the word; all others need none.
    told = F.when(F.col("shared"), F.concat_ws("\0", "lang", "term")).otherwise(F.lit(""))
    by_source = cut_lineage(used.join(bounded_broadcast(shared), "digest", "left").groupBy("digest", told.alias("told"), "source")
                            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    own = F.when(F.col("told") == "", F.col("least.lang")).otherwise(F.substring_index("told", "\0", 1))
    terms = by_source.groupBy("digest", "told").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = terms.where(F.col("docs") >= documents).join(names, "digest").select(
        "digest", "told", own.alias("lang"), "lang_n",
        F.when(F.col("told") == "", F.col("least.term")).otherwise(F.substring_index("told", "\0", -1)).alias("term"))
    terms = cut_lineage(terms)

    # Totals: per language its terms and their uses, per source the uses; every source met is there.
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    placed = by_source.select("digest", "told", "source", "n").join(
        bounded_broadcast(terms.select("digest", "told", "lang", "lang_n")), ["digest", "told"])
    totals = placed.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    sources = counted.where("term IS NULL").select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").select("lang", "source", *(F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")))
    sources = cut_lineage(sources.withColumn("unused", F.when(F.col("terms") > 0, _share(none, F.col("total"), F.col("terms")))
                                             .otherwise(none)))
    shares = cut_lineage(placed.join(bounded_broadcast(sources), ["lang", "source"]).select(
        "digest", "told", "lang", "source", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share")))
    return _pairs(sources, shares).unionAll(_distinctive(shares, terms, top))


def _pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum of differences over all terms for each two sources of a language.

    A term that neither source uses always adds the same difference. It is
    added for all terms at first, then mended for terms that one of them uses
    (by how many have each share) and for those that both use.
    """
    one, other = F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")
    others = bounded_broadcast(sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused")))
    apart = F.abs(F.col("unused") - F.col("item_unused"))
    each = sources.join(others, "lang").where("source < item").select(
        "lang", "source", "item", (F.col("terms") * apart).alias("value"))
    known = sources.select("lang", "source", "unused")
    in_one = shares.groupBy("lang", "source", "share").count().join(bounded_broadcast(known), ["lang", "source"]).join(
        others, "lang").where("source != item").select(
        "lang", one, other, (F.col("count") * (F.abs(F.col("share") - F.col("item_unused")) - apart)).alias("value"))
    mine = shares.select("digest", "told", "lang", "source", "share").join(bounded_broadcast(known), ["lang", "source"])
    theirs = mine.select("digest", "told", F.col("source").alias("item"), F.col("share").alias("item_share"),
                         F.col("unused").alias("item_unused"))
    in_both = mine.join(theirs, ["digest", "told"]).where("source < item").select(
        "lang", "source", "item", (F.abs(F.col("share") - F.col("item_share")) - F.abs(F.col("share") - F.col("item_unused"))
                                   - F.abs(F.col("unused") - F.col("item_share")) + apart).alias("value"))
    both = each.unionAll(in_one).unionAll(in_both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    swapped = both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return both.unionAll(swapped).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def _distinctive(shares: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """The terms whose share in a source exceeds that in its language most; words join what may be kept."""
    more = shares.where("share > lang_share").withColumn("value", F.col("share") - F.col("lang_share"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    near = more.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    named = near.join(terms.select("digest", "told", "term"), ["digest", "told"])
    rank = F.row_number().over(by_value.orderBy(F.desc("value"), "term"))
    return named.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources of all documents compared by language."""
    return divergence(spark.read.parquet(table_path(data_dir, "documents")))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS found FROM documents),
words AS (SELECT id, lang, source,
                 translate(unnest(found), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30),
grid AS (SELECT g.lang, g.source, k.term, k.lang_n, coalesce(c.n, 0) AS n
         FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang)
         LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) c USING (lang, source, term)),
totals AS (SELECT *, sum(n) OVER source_rows AS total, sum(lang_n) OVER source_rows AS lang_total,
                  count(*) OVER source_rows AS v FROM grid WINDOW source_rows AS (PARTITION BY lang, source)),
shares AS (SELECT *, 1 + (1000000000::HUGEINT * (n + 5)) // (total + 5 * v) AS p,
                  1 + (1000000000::HUGEINT * (lang_n + 5)) // (lang_total + 5 * v) AS q FROM totals),
pairs AS (SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
          FROM (SELECT DISTINCT lang, source FROM docs) a
          JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source != b.source
          LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
          LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL),
items AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs
          UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
