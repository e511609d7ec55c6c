"""The scoring inbox: landed scoring files read as a stream.

Files land as rows tagged with ``source_file`` (a landing path dated by
business day) and ``arrived_at``. A file can land again later (a replay)
and can arrive days after its business day.

``InboxStream`` lets each distinct row through once: digests of the rows seen
are kept in the stream's state store, spread by digest, so no batch rereads
landed rows and a huge file is no burden to one task. Every output of
micro-batch N is written under ``.../batch_id=N`` with overwrite, so a batch
that runs again after a restart rewrites the same folders. First arrivals are
kept in a registry with one row per file and batch.

A file's first landing may turn up after a later one. Rows accepted until then
stay in the tables, but ``read`` passes on those of first landings only, so
the result is the same however the files fall into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators.integrity import validate_input
from churnscope.operators.views import bounded_broadcast
from churnscope.session import cut_lineage, exists

LANDING_DAY = r"landing/scoring/(\d{4}-\d{2}-\d{2})"
LANDING_WINDOW_SECONDS = 3600
LATE_HOURS = 24


def business_day(col: str = "source_file") -> Column:
    return F.to_date(F.regexp_extract(F.col(col), LANDING_DAY, 1))


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / F.lit(1e6)


def first_landing_flag(arrived: Column, first: Column) -> Column:
    return _seconds(arrived) <= _seconds(first) + F.lit(LANDING_WINDOW_SECONDS)


def count_landings(spark: SparkSession, source_dir: str, schema, out_root: str, by: Sequence[str] = (),
                   file_glob: str | None = None) -> DataFrame:
    """Rows and labelled rows per file, arrival and ``by``, counted by a stream that resumes where it stopped.

    A count can be spread over several rows, one for each batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source_file", "arrived_at", *by).agg(
            F.count(F.lit(1)).alias("rows"), F.count("churn_label").alias("labelled_rows"))
        counts.write.mode("overwrite").parquet(f"{out_root}/counts/batch_id={batch_id}")

    _run(_source(spark, source_dir, schema, file_glob), write, f"{out_root}/_checkpoint")
    return spark.read.parquet(f"{out_root}/counts").drop("batch_id")


def file_audit(landings: DataFrame) -> DataFrame:
    """Per file: first arrival, landings, rows of the first landing and lateness.

    ``landings`` are counts of ``count_landings``; the gap analysis runs per
    file over its distinct arrivals.
    """
    arrivals = landings.groupBy("source_file", "arrived_at").agg(F.sum("rows").alias("_n"))
    w = Window.partitionBy("source_file")
    ordered = Window.partitionBy("source_file").orderBy("arrived_at")
    a = arrivals.withColumn("_first", F.min("arrived_at").over(w))
    a = a.withColumn("_in_first", first_landing_flag(F.col("arrived_at"), F.col("_first")))
    prev = F.lag("arrived_at").over(ordered)
    prev_in_first = F.lag("_in_first").over(ordered)
    starts_replay = (~F.col("_in_first")) & (
        prev_in_first | (_seconds(F.col("arrived_at")) - _seconds(prev) > F.lit(LANDING_WINDOW_SECONDS)))
    a = a.withColumn("_replay_start", starts_replay)
    per_file = a.groupBy("source_file").agg(
        F.min("arrived_at").alias("first_arrived"),
        (F.lit(1) + F.count_if(F.col("_replay_start"))).cast("int").alias("landings"),
        F.sum(F.when(F.col("_in_first"), F.col("_n")).otherwise(0)).cast("long").alias("rows_first"),
    )
    day = business_day()
    lateness = (_seconds(F.col("first_arrived")) - F.unix_date(day).cast("double") * 86400.0) / 3600.0
    return per_file.select(
        "source_file", day.alias("business_day"), "first_arrived", "landings", "rows_first",
        lateness.alias("lateness_hours"), (lateness > LATE_HOURS).alias("late"))


def first_landing_rows(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Rows of each file's first landing: within an hour of its first arrival among ``arrivals``."""
    first = arrivals.groupBy(F.col("source_file").alias("_file")).agg(F.min("arrived_at").alias("_first"))
    # One row per file: broadcast only below the row bound.
    return rows.join(bounded_broadcast(first), F.col("source_file").eqNullSafe(F.col("_file"))).filter(
        first_landing_flag(F.col("arrived_at"), F.col("_first"))).select(*rows.columns)


def daily_volume(landings: DataFrame, audit: DataFrame) -> DataFrame:
    """Per business day: files, first-landing rows, customers, late files and labelled rows.

    ``landings`` are counts of ``count_landings`` by ``customer_id``.
    """
    per_day = first_landing_rows(landings, landings).groupBy(business_day().alias("business_day")).agg(
        F.sum("rows").alias("rows"), F.countDistinct("customer_id").cast("long").alias("customers"),
        F.sum("labelled_rows").alias("labelled_rows"))
    files = audit.groupBy("business_day").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.count_if(F.col("late")).cast("long").alias("late_files"))
    return files.join(per_day, "business_day", "left").select(
        "business_day", "files", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("customers", F.lit(0)).alias("customers"), "late_files",
        F.coalesce("labelled_rows", F.lit(0)).alias("labelled_rows"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
            max_files: int | None = None) -> DataFrame:
    """What lands in ``source_dir`` or, given ``file_glob``, in the files and folders there whose name matches it."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # In braces even a plain name is a pattern; only patterns may name a single file as well as a folder of part files.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{file_glob}}}" if file_glob else source_dir)


def _run(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Passes everything that has landed to ``write``, batch by batch, and stops."""
    query = (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once, also over the batches of a stream, which remembers 16 bytes of it.

    Nulls are digested as such: a value that moves to another column makes another row.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    keyed = rows.withColumns({"_digest_1": F.xxhash64(nulls, *rows.columns),
                              "_digest_2": F.xxhash64(*reversed(rows.columns), nulls)})
    return keyed.dropDuplicates(["_digest_1", "_digest_2"]).drop("_digest_1", "_digest_2")


class InboxStream:
    """Checkpointed landing of the scoring inbox.

    Writes under ``out_root``: ``landed`` (distinct rows), ``registry`` (first
    arrival per file), ``clean`` (first-landing rows, typed), ``quarantine``
    (rows that cannot be typed or hold none of a column's ``levels``) and, when
    a ``scorer`` is given, ``scores``, all partitioned by ``batch_id``.

    ``on_scores(scores, afresh)`` gets the scores of each batch. Where a first
    landing turned up late, earlier scores may have lapsed; it then gets all
    scores that hold, with ``afresh`` true.
    """

    def __init__(self, spark: SparkSession, out_root: str,
                 scorer: Callable[[DataFrame], DataFrame] | None = None,
                 on_scores: Callable[[DataFrame, bool], None] | None = None,
                 levels: dict[str, Sequence[str]] | None = None):
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.scorer = scorer
        self.on_scores = on_scores
        self.levels = levels

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Writes a batch's part of a table and returns it as written."""
        path = f"{self.path(name)}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _register(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """First arrivals of the batch's files, as known now (``arrived_at``) and before it (``before``)."""
        firsts = rows.groupBy("source_file").agg(F.min("arrived_at").alias("_now"))
        known = self.spark.createDataFrame([], "_file string, before timestamp")
        # Only a registry without any finished batch counts as missing; other errors are raised.
        if exists(self.spark, f"{self.path('registry')}/batch_id=*/_SUCCESS"):
            known = self.spark.read.parquet(self.path("registry")).where(F.col("batch_id") < batch_id).groupBy(
                F.col("source_file").alias("_file")).agg(F.min("arrived_at").alias("before"))
        joined = firsts.join(known, F.col("source_file").eqNullSafe(F.col("_file")), "left")
        return self._write(joined.select("source_file", F.least("_now", "before").alias("arrived_at"), "before"),
                           "registry", batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Takes in the rows of a batch, none of which an earlier batch had."""
        rows = self._write(batch, "landed", batch_id)
        registry = self._register(rows, batch_id)
        valid, rejected = validate_input(first_landing_rows(rows, registry), levels=self.levels)
        clean = self._write(valid, "clean", batch_id)
        self._write(rejected, "quarantine", batch_id)
        if self.scorer is not None:
            scores = self._write(self.scorer(clean), "scores", batch_id)
            if self.on_scores is not None:
                afresh = not registry.where("arrived_at < before").isEmpty()
                self.on_scores(self.read("scores", batch_id) if afresh else scores, afresh)

    def run(self, source_dir: str, schema, file_glob: str | None = None, max_files: int | None = None) -> None:
        """Processes everything that has landed in ``source_dir`` and stops."""
        before = self.spark.conf.get(STATE_STORE)
        # Digests of all rows outgrow memory: they are kept on disk.
        self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            _run(distinct_rows(_source(self.spark, source_dir, schema, file_glob, max_files)), self.process_batch,
                 self.path("_checkpoint"))
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def read(self, name: str, last_batch: int | None = None) -> DataFrame:
        """A table's rows that belong to first landings, up to ``last_batch`` if given."""
        def table(part: str) -> DataFrame:
            df = self.spark.read.parquet(self.path(part))
            return (df if last_batch is None else df.where(F.col("batch_id") <= last_batch)).drop("batch_id")

        return first_landing_rows(table(name), table("registry"))


def upsert_latest(target_path: str, incoming: DataFrame, key: str = "customer_id", buckets: int = 64,
                  afresh: bool = False) -> None:
    """Merges scored rows into a latest-score table keyed by ``key``.

    The table is partitioned by a hash bucket of the key; only buckets that
    the incoming rows touch are read and rewritten (dynamic partition
    overwrite). The kept row per key is the greatest (scored_at,
    source_file), so merging a batch twice, or batches in any order,
    gives the same table. With ``afresh``, ``incoming`` replaces the whole table.
    """
    spark = incoming.sparkSession
    rows = incoming.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
    merged_input = rows
    # A table that exists but cannot be read must fail here: overwriting it would lose its other rows.
    if not afresh and exists(spark, target_path):
        touched = rows.select("bucket").distinct()  # at most ``buckets`` rows
        current = spark.read.parquet(target_path).join(F.broadcast(touched), "bucket", "left_semi")
        merged_input = current.unionByName(rows)
    best = merged_input.groupBy("bucket", key).agg(
        F.max(F.struct("scored_at", "source_file", "probability", "prediction")).alias("_best"))
    merged = best.select(key, "_best.source_file", "_best.scored_at", "_best.probability", "_best.prediction",
                         "bucket")
    # The merged buckets are materialised in the checkpoint folder first, so
    # the write no longer reads the partitions it overwrites.
    merged = cut_lineage(merged)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "static" if afresh else "dynamic")
     .partitionBy("bucket").parquet(target_path))
