"""Census income: reshape the wide spreadsheet export into a zip-level table.

The sheet has a label column, one text column per zip code named
``<prefix><zip>`` and filler columns. Median and mean household income sit
in two rows found by their label. Cells hold text with thousands commas,
``-`` for no estimate and ``250,000+`` for top-coded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import parse_plain_number

LABEL_COLUMN = "label_grouping"
ZIP_PREFIX = "zcta5_"
MEDIAN_LABEL = "Median income (dollars)"
MEAN_LABEL = "Mean income (dollars)"


def census_income(
    sheet: DataFrame,
    label_col: str = LABEL_COLUMN,
    zip_prefix: str = ZIP_PREFIX,
    median_label: str = MEDIAN_LABEL,
    mean_label: str = MEAN_LABEL,
) -> DataFrame:
    """One row per zip column: zip_code, median_income, mean_income (decimal(10,2)).

    Rows are chosen by label, each income from its own row. Filler columns
    are ignored. The sheet is filtered to two rows before it is unpivoted,
    so the shuffle carries two cells per zip.
    """
    zip_cols = [c for c in sheet.columns if c.startswith(zip_prefix)]
    # One stack() expression keeps the unpivot a single JVM-side projection;
    # building thousands of Column objects from Python costs seconds.
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in zip_cols)
    cells = sheet.filter(F.col(label_col).isin(median_label, mean_label)).selectExpr(
        f"`{label_col}`", f"stack({len(zip_cols)}, {pairs}) AS (column_name, cell)")
    wide = cells.groupBy("column_name").agg(
        F.max(F.when(F.col(label_col) == median_label, F.col("cell"))).alias("median_text"),
        F.max(F.when(F.col(label_col) == mean_label, F.col("cell"))).alias("mean_text"),
    )
    # Zips without either labelled row still get a row of nulls.
    names = ", ".join(f"'{c}'" for c in zip_cols)
    all_zips = sheet.sparkSession.range(1).selectExpr(f"explode(array({names})) AS column_name")
    return all_zips.join(wide, "column_name", "left").select(
        F.substring(F.col("column_name"), len(zip_prefix) + 1, 1 << 20).alias("zip_code"),
        parse_plain_number("median_text", drop_commas=True).alias("median_income"),
        parse_plain_number("mean_text", drop_commas=True).alias("mean_income"),
    )
