"""Declared schemas of the telecom source tables and typed readers.

Types follow the operational database's DDL: text as string, counts as
int, money as decimal(10,2). Zip codes stay text so leading zeros survive.
The misspelt names (``interntet_service``, ``reffered_friend``,
``n_refferals``) are the source's own and are kept so its files load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
S, I = T.StringType(), T.IntegerType()

YES_NO_SERVICE = [
    "reffered_friend", "phone_service", "multiple_lines", "interntet_service",
    "online_security", "online_backup", "device_prot_plan", "premium_support",
    "streaming_tv", "streaming_movies", "streaming_music", "unlimited_data",
    "paperless_billing",
]
YES_NO_DEMOGRAPHICS = ["senior", "married", "dependents"]
MONEY_COLUMNS = [
    "monthly_charge", "total_charges", "total_refunds",
    "total_extra_data_charges", "total_long_dist_charges", "total_revenue",
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "demographics": _schema(
        ("customer_id", S), ("gender", S), ("age", I), ("senior", S), ("married", S),
        ("dependents", S), ("number_of_dependents", I),
    ),
    "customer_location": _schema(
        ("customer_id", S), ("location_id", S), ("country", S), ("state", S), ("city", S),
        ("zip_code", S), ("lat_long", S),
    ),
    "churn_service": _schema(
        ("customer_id", S), ("service_id", S), ("quarter", S), ("reffered_friend", S),
        ("n_refferals", I), ("tenure_months", I), ("offer", S), ("phone_service", S),
        ("multiple_lines", S), ("interntet_service", S), ("internet_type", S),
        ("avg_monthly_gb_download", I), ("online_security", S), ("online_backup", S),
        ("device_prot_plan", S), ("premium_support", S), ("streaming_tv", S),
        ("streaming_movies", S), ("streaming_music", S), ("unlimited_data", S),
        ("contract", S), ("paperless_billing", S), ("payment_method", S),
        *[(m, MONEY) for m in MONEY_COLUMNS],
    ),
    "churn_status": _schema(
        ("customer_id", S), ("status_id", S), ("quarter", S), ("satisfaction_score", I),
        ("customer_status", S), ("churn_label", S), ("churn_score", I), ("cltv", I),
        ("churn_category", S), ("churn_reason", S),
    ),
    "zip_population": _schema(("id", I), ("zip_code", S), ("population", I)),
}

# Primary keys of the customer tables and the zip dimension.
KEYS: dict[str, str] = {
    "demographics": "customer_id",
    "customer_location": "customer_id",
    "churn_service": "customer_id",
    "churn_status": "customer_id",
    "zip_population": "zip_code",
}

CUSTOMER_TABLES = ["demographics", "customer_location", "churn_service", "churn_status"]
SOURCE_TABLES = CUSTOMER_TABLES + ["zip_population", "census_sheet"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, declared types.

    Columns are cast with ``try_cast`` so one malformed cell becomes null
    instead of failing the job; integrity checks report such cells.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir`` under its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
