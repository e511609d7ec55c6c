"""Cleaning and labelling of the full customer view.

Everything here is a projection or a filter, so Catalyst collapses the
whole chain into one stage with the scan below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import is_yes, not_equal_keep_null, null_or_blank, to_double

NO_OFFER = "Offer wasn't made"
NO_INTERNET = "No internet"
DID_NOT_CHURN = "did not churn"

# Columns the structurized table drops (bookkeeping and constant columns).
STRUCTURE_DROP = [
    "country", "state", "quarter", "location_id", "service_id", "status_id",
    "churn_score", "customer_status",
]
# Columns prepare_features drops: outcomes that leak the label, raw age and
# identifiers that only duplicate other features.
FEATURE_DROP = [
    "churn_reason", "churn_category", "age", "mean_income", "zip_code", "gender",
    "satisfaction_score", "churn_label",
]
PREMIUM_ADDONS = ["online_security", "online_backup", "device_prot_plan", "premium_support"]


def filter_cohort(df: DataFrame, status_col: str = "customer_status", exclude: str = "Joined") -> DataFrame:
    """Established customers: rows whose status is not ``exclude``; a null status stays."""
    return df.filter(not_equal_keep_null(status_col, exclude))


def add_target(df: DataFrame, col: str = "churn_label", positive: str = "Yes", name: str = "target") -> DataFrame:
    """``target`` is 1 where ``col`` is exactly ``positive``, else 0 (null included)."""
    return df.withColumn(name, is_yes(col, positive))


def recode_offer(c: str | Column = "offer") -> Column:
    """The text 'None' (and a missing offer) becomes "Offer wasn't made"."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == "None"), F.lit(NO_OFFER)).otherwise(col)


def fill_blank(c: str, value: str = DID_NOT_CHURN) -> Column:
    """Null, empty or white-space text becomes ``value``; other text is unchanged."""
    return F.when(null_or_blank(c), F.lit(value)).otherwise(F.col(c))


def round_coordinate(c: str, digits: int = 5) -> Column:
    """Text to double (surrounding spaces allowed), rounded half-to-even."""
    return F.bround(to_double(c), digits)


def structurize(full: DataFrame, drop_joined: bool = True) -> DataFrame:
    """Cleans the full view for modelling.

    Recodes the offer and internet-type sentinels, fills blank churn
    outcomes, parses coordinates, copies age to ``age_NA`` (masking is a
    separate, explicit step) and drops new customers and bookkeeping columns.
    """
    df = filter_cohort(full) if drop_joined else full
    replaced = {
        "offer": recode_offer("offer"),
        "internet_type": F.when(F.col("interntet_service") == "No", F.lit(NO_INTERNET))
        .otherwise(F.col("internet_type")),
        "latitude": round_coordinate("latitude"),
        "longitude": round_coordinate("longitude"),
    }
    for c in ("churn_category", "churn_reason"):
        if c in df.columns:
            replaced[c] = fill_blank(c)
    keep = [c for c in df.columns if c not in STRUCTURE_DROP]
    out = df.select(*[replaced.get(c, F.col(c)).alias(c) for c in keep])
    return out.withColumn("age_NA", F.col("age"))


def prepare_features(full: DataFrame, drop_joined: bool = True) -> DataFrame:
    """Raw model features: structurized rows without leaking or identifying
    columns, keyed by ``customer_id``, with the binary ``target``.

    Outcome columns that are absent (scoring input) are simply skipped.
    """
    df = structurize(full, drop_joined=drop_joined)
    if "churn_label" in df.columns:
        df = add_target(df)
    else:
        df = df.withColumn("target", F.lit(None).cast("int"))
    return df.drop(*[c for c in FEATURE_DROP if c in df.columns])


def feature_flags(df: DataFrame) -> DataFrame:
    """Indicator features derived per customer."""
    addons = sum(is_yes(c) for c in PREMIUM_ADDONS)
    return df.select(
        "customer_id",
        F.col("age").isNull().cast("int").alias("missing_age"),
        F.col("median_income").isNull().cast("int").alias("missing_median_income"),
        F.when(F.col("total_refunds") > 0, 1).otherwise(0).alias("refund_present"),
        F.when(addons >= 3, 1).otherwise(0).alias("premium_services"),
        F.when(F.col("tenure_months") <= 6, 1).otherwise(0).alias("is_new_client"),
    )
