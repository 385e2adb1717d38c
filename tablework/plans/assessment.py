"""How evenly tax districts assess property, by the usual measures of ratio studies.

An assessment is fair if its ratio to the price is the same for all property. The
dispersion says how far ratios lie from the district's median, and the price
differential is above 1 where dear property is assessed too low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.keys import join_on
from tablework.operators.median import grouped_median
from tablework.plans.housing import FIRST_SALES_SQL, first_sales_of, prepared_of
from tablework.runtime import freeze
from tablework.sources.tables import read_table

DISTRICT_YEAR = ["TaxDistrict", "sale_year"]


def assessment_ratios_of(sales: DataFrame) -> DataFrame:
    """Median ratio of assessed value to price, dispersion and price differential by district and year.

    Only sales in a district with a price and a total value above zero count. Those
    without a readable date form a year of their own, NULL.
    """
    value, price = F.col("TotalValue").cast("double"), F.col("SalePrice").cast("double")
    rated = freeze(
        sales.where((value > 0) & (price > 0) & F.col("TaxDistrict").isNotNull())
        .select("TaxDistrict", F.year("SaleDateConverted").alias("sale_year"), "TotalValue", "SalePrice", (value / price).alias("ratio"))
    )
    medians = grouped_median(rated, DISTRICT_YEAR, "ratio", count="sales", out="median_ratio")
    return join_on(rated, medians, DISTRICT_YEAR).groupBy(*DISTRICT_YEAR, "sales", "median_ratio").agg(
        (100 * F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.col("median_ratio")).alias("dispersion"),
        (F.avg("ratio") / (F.sum("TotalValue") / F.sum("SalePrice"))).alias("price_differential"),
    )


def assessment_ratios(spark: SparkSession, base: str) -> DataFrame:
    """The ratio study over all recorded sales, each repeated entry counted once."""
    return assessment_ratios_of(first_sales_of(prepared_of(read_table(spark, base, "housing_sales"))))


ASSESSMENT_RATIOS_SQL = f"""
WITH rated AS (
  SELECT TaxDistrict, YEAR(SaleDateConverted) AS sale_year, TotalValue, SalePrice,
         TotalValue::DOUBLE / SalePrice AS ratio,
         MEDIAN(TotalValue::DOUBLE / SalePrice) OVER (PARTITION BY TaxDistrict, YEAR(SaleDateConverted)) AS middle
  FROM ({FIRST_SALES_SQL}) WHERE TotalValue > 0 AND SalePrice > 0 AND TaxDistrict IS NOT NULL
)
SELECT TaxDistrict, sale_year, COUNT(*), ANY_VALUE(middle), 100 * AVG(ABS(ratio - middle)) / ANY_VALUE(middle),
       AVG(ratio) / (SUM(TotalValue)::DOUBLE / SUM(SalePrice))
FROM rated GROUP BY 1, 2
"""
