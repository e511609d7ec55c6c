"""The corpus pipeline's stages on small made-up documents, odd rows included."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, source string, lang string, text string, size int"


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture()
def docs(spark):
    copy = words("copy", 60)
    return spark.createDataFrame([
        (1, "a", "en", copy, 0), (2, "a", None, copy + " more", 0), (3, None, "en", words("own", 50), 0),
        (3, None, "en", words("own", 50), 0), (4, "b", "en", None, None), (5, "b", "en", "", 0),
        (None, "b", "en", words("nameless", 40), 0), (None, "b", "en", words("unnamed", 40), 0)], SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda k: (k is not None, k))


def test_one_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == [None, None, 1, 3, 4, 5]


def test_mix_keeps_rows_apart(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    times = {t: n for t, n in mixed.groupBy("text").count().collect()}
    assert all(n <= 3 * (2 if t.startswith("own") else 1) for t, n in times.items())
    assert not {None, ""} & set(times)


def test_rows_without_or_with_shared_ids_are_judged_one_by_one(spark, scratch):
    passage, other = words("asked", 30), words("other", 30)
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([
        (None, "a", "en", other, 0), (None, "a", "en", other, 0), (None, "a", "en", passage, 0), (None, "a", "en", "", 0),
        (7, "a", "en", words("seven", 30), 0), (7, "a", "en", words("also", 30), 0), (7, "a", "en", passage, 0), (9, "a", "en", other, 0)],
        SCHEMA)
    texts = lambda df: sorted(r.text for r in df.select("text").collect())
    once = pipeline.keep_one_of_each(spark, docs, scratch)
    assert texts(once) == sorted(["", other, passage, words("seven", 30), words("also", 30)])
    assert ids(once) == [None, 7, 7, 7, 9]
    clean = pipeline.keep_uncontaminated(spark, docs, scratch)
    assert texts(clean) == sorted(["", other, other, other, words("seven", 30), words("also", 30)])
    # One source alone is taken as it is, but for the empty text.
    assert texts(pipeline.mix_sources(spark, docs, scratch)) == sorted(r.text for r in docs.collect() if r.text)


@pytest.mark.parametrize("stage", [pipeline.keep_one_of_each, pipeline.mix_sources])
def test_empty_table(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").collect() == []


def test_whole_pipeline(spark, small_dir):
    packed = pipeline.run(spark, small_dir).collect()
    assert packed and all(r.n_tokens > 1 for r in packed)
    assert len({r.start for r in packed}) == len(packed)
