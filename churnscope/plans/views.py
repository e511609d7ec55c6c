"""Jobs that build the joined customer views from a folder of source tables.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The SQL
constants beside them state the same results in plain SQL over the raw
tables (registered as views under their table names); the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import cleaning, views
from churnscope.session import work_dir
from churnscope.sources import census, files
from churnscope.sources.tables import read_table


def customer_tables(spark: SparkSession, data_dir: str) -> views.CustomerTables:
    return views.CustomerTables.load(spark, data_dir)


def full(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.full_view(customer_tables(spark, data_dir))


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-view rows of established customers, with the binary target."""
    return cleaning.add_target(cleaning.filter_cohort(full(spark, data_dir)))


def master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.master_view(customer_tables(spark, data_dir))


def geo_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.geo_view(customer_tables(spark, data_dir))


def full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 53-column view, also registered as the temporary view ``v_full``."""
    tables = customer_tables(spark, data_dir)
    views.register_views(tables)
    return spark.table("v_full")


def census_income(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reshapes the census sheet and writes it as the income table."""
    out = out_dir or work_dir(spark, "income", data_dir)
    income = census.census_income(read_table(spark, data_dir, "census_sheet"))
    income.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rekey_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.rekey_population(read_table(spark, data_dir, "zip_population"))


def split_lat_long(spark: SparkSession, data_dir: str) -> DataFrame:
    loc = read_table(spark, data_dir, "customer_location")
    return views.split_lat_long(loc).select(
        "customer_id", "location_id", "zip_code", "lat_long", "latitude", "longitude")


def export_full_view_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the full view as headered CSV and returns the rows read back."""
    out = out_dir or work_dir(spark, "full_view_csv", data_dir)
    view = full(spark, data_dir)
    files.write_csv(view, out)
    return files.read_csv(spark, out, view.schema)


# --- The same results in SQL (checked against DuckDB by the tests) ---

PLAIN_NUMBER_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def _unique_rows(table: str) -> str:
    return (f"(SELECT * FROM (SELECT DISTINCT * FROM {table}) "
            f"QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)")


def _income_cell(label: str) -> str:
    text = f"replace(trim(max(CASE WHEN label_grouping = '{label}' THEN cell END)), ',', '')"
    return f"CASE WHEN regexp_full_match({text}, {PLAIN_NUMBER_SQL}) THEN CAST({text} AS DECIMAL(10,2)) END"


CENSUS_INCOME_SQL = f"""
SELECT substr(column_name, 7) AS zip_code,
       {_income_cell('Median income (dollars)')} AS median_income,
       {_income_cell('Mean income (dollars)')} AS mean_income
FROM census_sheet UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^zcta5_')))
GROUP BY column_name
"""

REKEY_POPULATION_SQL = """
SELECT zip_code,
       CAST(CASE WHEN min(population) = max(population) AND count(population) = count(*)
                 THEN min(population) END AS INTEGER) AS population
FROM zip_population WHERE zip_code IS NOT NULL GROUP BY zip_code
"""

SPLIT_LAT_LONG_SQL = """
SELECT customer_id, location_id, zip_code, lat_long,
       split_part(lat_long, ',', 1) AS latitude, split_part(lat_long, ',', 2) AS longitude
FROM customer_location
"""

# The customer base: each customer table reduced to keys with one distinct row.
CUSTOMER_JOIN_SQL = f"""
d AS {_unique_rows('demographics')},
l AS {_unique_rows('customer_location')},
s AS {_unique_rows('churn_service')},
st AS {_unique_rows('churn_status')},
pop AS ({REKEY_POPULATION_SQL}),
inc AS ({CENSUS_INCOME_SQL}),
j AS (
  SELECT d.*, l.location_id, l.country, l.state, l.city, l.zip_code,
         split_part(l.lat_long, ',', 1) AS latitude, split_part(l.lat_long, ',', 2) AS longitude,
         pop.population, inc.median_income, inc.mean_income,
         s.* EXCLUDE (customer_id), st.* EXCLUDE (customer_id, quarter)
  FROM d LEFT JOIN l ON d.customer_id = l.customer_id
         LEFT JOIN s ON d.customer_id = s.customer_id
         LEFT JOIN st ON d.customer_id = st.customer_id
         LEFT JOIN pop ON l.zip_code = pop.zip_code
         LEFT JOIN inc ON l.zip_code = inc.zip_code
)"""

FULL_VIEW_SELECT = f"""
SELECT {', '.join('population AS zip_population' if c == 'zip_population' else c
                  for c in views.FULL_COLUMNS)}
FROM j"""

FULL_VIEW_SQL = f"WITH {CUSTOMER_JOIN_SQL} {FULL_VIEW_SELECT}"
MASTER_VIEW_SQL = f"WITH {CUSTOMER_JOIN_SQL} SELECT {', '.join(views.MASTER_COLUMNS)} FROM j"
GEO_VIEW_SQL = f"WITH {CUSTOMER_JOIN_SQL} SELECT {', '.join(views.GEO_COLUMNS)} FROM j"

# CTE list ending in ``full_view`` and ``cohort`` (established customers
# with the binary target); queries append their own SELECT.
COHORT_SQL = f"""{CUSTOMER_JOIN_SQL},
full_view AS ({FULL_VIEW_SELECT}),
cohort AS (
  SELECT *, CAST(coalesce(churn_label = 'Yes', false) AS INTEGER) AS target
  FROM full_view WHERE customer_status IS DISTINCT FROM 'Joined'
)"""
