"""Ingest and integrity jobs over the raw source tables.

Jobs take ``(spark, data_dir)``; those that write use a stable folder
under the session's checkpoint root (or an explicit ``out_dir``) and
overwrite it, so reruns replace their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import integrity
from churnscope.session import work_dir
from churnscope.sources import loading
from churnscope.sources.census import census_income
from churnscope.sources.tables import CUSTOMER_TABLES, KEYS, read_table
from churnscope.plans.views import CENSUS_INCOME_SQL


def load_source_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed tables and quarantine written; returns the row accounting per table."""
    out = out_dir or work_dir(spark, "typed_sources", data_dir)
    return loading.load_source_tables(spark, data_dir, out)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys per raw table; zip_population is keyed by zip
    code, so its surrogate id is left out of the compared rows."""
    frames = []
    for name in [*CUSTOMER_TABLES, "zip_population"]:
        df = read_table(spark, data_dir, name)
        if name == "zip_population":
            df = df.drop("id")
        frames.append(integrity.key_violations(df, KEYS[name], name))
    return integrity.union_all(frames)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for name in [*CUSTOMER_TABLES, "zip_population"]:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        frames.append(integrity.column_rule_checks(df, name, integrity.NOT_NULL.get(name, [])))
    return integrity.union_all(frames)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    demo = read_table(spark, data_dir, "demographics")
    loc = read_table(spark, data_dir, "customer_location")
    refs = [
        integrity.orphans(read_table(spark, data_dir, t), "customer_id", demo, "customer_id",
                          f"{t}.customer_id->demographics.customer_id")
        for t in ("customer_location", "churn_service", "churn_status")
    ]
    refs.append(integrity.orphans(loc, "zip_code", read_table(spark, data_dir, "zip_population"), "zip_code",
                                  "customer_location.zip_code->zip_population.zip_code", broadcast_parent=True))
    refs.append(integrity.orphans(loc, "zip_code", census_income(read_table(spark, data_dir, "census_sheet")),
                                  "zip_code", "customer_location.zip_code->census_income.zip_code",
                                  broadcast_parent=True))
    return integrity.union_all(refs)


def validate_scoring_input(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per landed file: rows, valid rows and rejected rows. Typed valid rows
    and rejected rows (with the failing column) are written beside."""
    inbox = spark.read.parquet(f"{data_dir.rstrip('/')}/score_inbox.parquet")
    out = out_dir or work_dir(spark, "validated_inbox", data_dir)
    valid, rejected = integrity.validate_input(inbox)
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return integrity.validation_summary(inbox)


# --- The same results in SQL (checked against DuckDB by the tests) ---


def _key_sql(table: str, key: str, cols: str = "*") -> str:
    return f"""SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, sum(c)::BIGINT AS row_count,
       count(*)::BIGINT AS distinct_rows
FROM (SELECT {cols}, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY {key}
HAVING {key} IS NULL OR sum(c) > 1"""


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    [_key_sql(t, "customer_id") for t in CUSTOMER_TABLES]
    + [_key_sql("zip_population", "zip_code", "zip_code, population")])

_RULE_TABLES = {
    "demographics": ["customer_id", "gender", "age", "senior", "married", "dependents", "number_of_dependents"],
    "customer_location": ["customer_id", "location_id", "country", "state", "city", "zip_code", "lat_long"],
    "churn_service": None, "churn_status": None,
    "zip_population": ["id", "zip_code", "population"],
}


def _rules_sql() -> str:
    from churnscope.sources.tables import SCHEMAS

    parts = []
    for table in _RULE_TABLES:
        cols = [f.name for f in SCHEMAS[table].fields]
        for c in integrity.NOT_NULL.get(table, []):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {table}")
        for c in cols:
            if c in integrity.EXACT_LENGTH:
                cond = f"length({c}) <> {integrity.EXACT_LENGTH[c]}"
            elif c in integrity.MAX_LENGTH:
                cond = f"length({c}) > {integrity.MAX_LENGTH[c]}"
            else:
                cond = None
            if cond:
                parts.append(f"SELECT '{table}', '{c}', 'max_length', count(*) FILTER (WHERE {cond})::BIGINT "
                             f"FROM {table}")
            if c in integrity.MONEY_COLUMNS:
                parts.append(f"SELECT '{table}', '{c}', 'decimal_range', "
                             f"count(*) FILTER (WHERE abs({c}::DOUBLE) >= 100000000)::BIGINT FROM {table}")
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_RULES_SQL = _rules_sql()

CHECK_FOREIGN_KEYS_SQL = f"""WITH inc AS ({CENSUS_INCOME_SQL})
""" + "\nUNION ALL\n".join(
    [f"""SELECT '{t}.customer_id->demographics.customer_id' AS reference, customer_id AS orphan_key,
       count(*)::BIGINT AS child_rows FROM {t}
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM demographics WHERE customer_id IS NOT NULL)
GROUP BY customer_id""" for t in ("customer_location", "churn_service", "churn_status")]
    + ["""SELECT 'customer_location.zip_code->zip_population.zip_code', zip_code, count(*)::BIGINT FROM customer_location
WHERE zip_code IS NOT NULL AND zip_code NOT IN (SELECT zip_code FROM zip_population WHERE zip_code IS NOT NULL)
GROUP BY zip_code""",
       """SELECT 'customer_location.zip_code->census_income.zip_code', zip_code, count(*)::BIGINT FROM customer_location
WHERE zip_code IS NOT NULL AND zip_code NOT IN (SELECT zip_code FROM inc WHERE zip_code IS NOT NULL)
GROUP BY zip_code"""])


def rejected_row_sql() -> str:
    """SQL condition true for a scoring row that cannot be typed."""
    numeric = integrity.INT_FIELDS + integrity.DECIMAL_FIELDS + integrity.NUMERIC_TEXT_FIELDS
    pattern = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"

    def nz(c):
        return f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '\\s*') THEN NULL ELSE {c} END"

    return " OR ".join([f"({nz('customer_id')}) IS NULL"] + [
        f"(({nz(c)}) IS NOT NULL AND NOT regexp_full_match(trim({c}), {pattern}))" for c in numeric])


VALIDATE_SCORING_INPUT_SQL = f"""SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE NOT ({rejected_row_sql()}))::BIGINT AS valid_rows,
       count(*) FILTER (WHERE {rejected_row_sql()})::BIGINT AS rejected_rows
FROM score_inbox GROUP BY source_file"""
