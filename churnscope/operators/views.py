"""Joined customer views: master, geographic and full.

The customer tables arrive with repeated rows. Customers whose demographics
disagree are left out; in the other tables, rows of one customer are copies
and any of them serves, which lets Spark read only the columns in use. Every
table is then partitioned and sorted by ``customer_id``, so the three left
joins that follow need no further shuffle or sort. The zip-level dimensions are broadcast after a checked
row count; one zip can hold a tenth of all customers, so a shuffle join on
``zip_code`` would put that tenth in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.sources.census import census_income
from churnscope.session import work_dir
from churnscope.sources.tables import CUSTOMER_TABLES, read_sources, table_path

# A zip-level dimension is broadcast when it has at most this many rows
# (the United States has about 42,000 zip codes).
MAX_BROADCAST_ROWS = 2_000_000

MASTER_COLUMNS = [
    "customer_id", "gender", "age", "country", "state", "city", "zip_code", "population",
    "tenure_months", "offer", "contract", "monthly_charge", "total_revenue",
    "satisfaction_score", "cltv", "churn_label", "churn_reason",
]
GEO_COLUMNS = [
    "customer_id", "gender", "age", "married", "location_id", "country", "state", "city",
    "zip_code", "latitude", "longitude", "population", "total_revenue", "churn_label",
]
FULL_COLUMNS = [
    "customer_id", "gender", "age", "senior", "married", "dependents", "number_of_dependents",
    "location_id", "country", "state", "city", "zip_code", "latitude", "longitude",
    "zip_population", "median_income", "mean_income", "service_id", "quarter",
    "reffered_friend", "n_refferals", "tenure_months", "offer", "phone_service",
    "multiple_lines", "interntet_service", "internet_type", "avg_monthly_gb_download",
    "online_security", "online_backup", "device_prot_plan", "premium_support", "streaming_tv",
    "streaming_movies", "streaming_music", "unlimited_data", "contract", "paperless_billing",
    "payment_method", "monthly_charge", "total_charges", "total_refunds",
    "total_extra_data_charges", "total_long_dist_charges", "total_revenue", "status_id",
    "satisfaction_score", "customer_status", "churn_label", "churn_score", "cltv",
    "churn_category", "churn_reason",
]


def undisputed_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key: exact repeats collapse, keys with differing rows are dropped.

    Repeats collapse before the rows are brought together by key, so a key
    repeated very often is no burden.
    """
    alone = F.count(F.lit(1)).over(Window.partitionBy(key)) == 1
    return df.distinct().withColumn("_alone", alone).where("_alone").drop("_alone")


def first_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key of a table whose rows with equal keys are copies.

    Any row will do, so only the columns that a query uses are read, and each
    task passes on one row per key at most.
    """
    turn = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("_turn", turn).where("_turn = 1").drop("_turn")


def rekey_population(population: DataFrame) -> DataFrame:
    """Population keyed by zip code; the old surrogate id is dropped.

    One row per non-null zip; population is null when the zip's rows disagree.
    """
    return (
        population.filter(F.col("zip_code").isNotNull())
        .groupBy("zip_code")
        .agg(F.min("population").alias("_lo"), F.max("population").alias("_hi"),
             F.count_if(F.col("population").isNull()).alias("_nulls"))
        .select(
            "zip_code",
            F.when((F.col("_lo") == F.col("_hi")) & (F.col("_nulls") == 0), F.col("_lo"))
            .cast("int").alias("population"),
        )
    )


def split_lat_long(df: DataFrame, col: str = "lat_long", sep: str = ",") -> DataFrame:
    """Adds text ``latitude`` (before the first comma) and ``longitude``
    (between the first and second comma); an absent part is ''."""
    return df.withColumns({
        "latitude": F.split_part(F.col(col), F.lit(sep), F.lit(1)),
        "longitude": F.split_part(F.col(col), F.lit(sep), F.lit(2)),
    })


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, upper_bound: DataFrame | None = None
                      ) -> DataFrame:
    """Broadcast hint on ``df`` only after counting that it has at most ``max_rows``.

    ``upper_bound`` may name a frame known to have at least as many rows as
    ``df`` whose count is cheap (a plain Parquet scan, answered from file
    footers). Beyond the bound the frame is returned unhinted and the
    planner uses a shuffle join, with adaptive skew-join splitting of hot keys.
    """
    probe = upper_bound if upper_bound is not None else df
    return F.broadcast(df) if probe.limit(max_rows + 1).count() <= max_rows else df


def join_exploded(rows: DataFrame, table: DataFrame, on: list[str], max_rows: int) -> DataFrame:
    """Inner join of exploded ``rows`` with ``table``, which is broadcast up to ``max_rows``; beyond that both are shuffled.

    Spark takes exploded rows for as few as there were before, so left to
    itself it may gather all of them in the driver to broadcast them.
    """
    return rows.hint("merge").join(bounded_broadcast(table, max_rows), on)


class CustomerTables:
    """The six sources of one data folder, deduplicated and ready to join."""

    def __init__(self, tables: dict[str, DataFrame], income: DataFrame | None = None):
        self.raw = tables
        self.base = {t: (undisputed_rows if t == "demographics" else first_rows)(tables[t], "customer_id")
                     for t in CUSTOMER_TABLES}
        self.population = rekey_population(tables["zip_population"])
        self.income = census_income(tables["census_sheet"]) if income is None else income

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "CustomerTables":
        tables = read_sources(spark, data_dir, [*CUSTOMER_TABLES, "zip_population"])
        return cls(tables, income_table(spark, data_dir))

    def joined(self, with_income: bool) -> DataFrame:
        demo = self.base["demographics"]
        loc = split_lat_long(self.base["customer_location"]).drop("lat_long")
        svc = self.base["churn_service"]
        status = self.base["churn_status"].drop("quarter")
        df = (
            demo.join(loc, "customer_id", "left")
            .join(svc, "customer_id", "left")
            .join(status, "customer_id", "left")
        )
        # Re-keying never adds rows, so the raw table's count bounds it.
        df = df.join(bounded_broadcast(self.population, upper_bound=self.raw["zip_population"]), "zip_code", "left")
        if with_income:
            df = df.join(bounded_broadcast(self.income), "zip_code", "left")
        return df


def master_view(tables: CustomerTables) -> DataFrame:
    """17 key business columns, one row per customer of demographics."""
    return tables.joined(with_income=False).select(*MASTER_COLUMNS)


def geo_view(tables: CustomerTables) -> DataFrame:
    """14 geographic, revenue and label columns, one row per customer."""
    return tables.joined(with_income=False).select(*GEO_COLUMNS)


def full_view(tables: CustomerTables) -> DataFrame:
    """The 53-column customer view used for training and scoring."""
    df = tables.joined(with_income=True).withColumnRenamed("population", "zip_population")
    return df.select(*FULL_COLUMNS)


def register_views(tables: CustomerTables, prefix: str = "v_") -> list[str]:
    """Registers the three views as temporary views for SQL users."""
    names = []
    for name, build in (("master", master_view), ("geo", geo_view), ("full", full_view)):
        view = f"{prefix}{name}"
        build(tables).createOrReplaceTempView(view)
        names.append(view)
    return names


def income_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census income table of ``data_dir``, reshaped once and reused.

    The sheet is zip-level (its size does not grow with customers) but wide,
    so reshaping it costs more planning than running. The result is written
    under the shared work folder, keyed by the sheet's path, size and
    modification time, and later jobs read that small table instead.
    """
    path = table_path(data_dir, "census_sheet")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    out = work_dir(spark, "income", path, str(status.getLen()), str(status.getModificationTime()))
    marker = jvm.org.apache.hadoop.fs.Path(f"{out}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        census_income(spark.read.parquet(path)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
