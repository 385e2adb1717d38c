"""Panel reports over case and vaccination deliveries that keep arriving.

A stream appends every delivered row to a table once. The reports take the
current version of each (location, date) from that table, so a row may arrive
or be restated however late. The cost of a delivery follows its own size, and
no streaming state has to hold the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.plans import epi
from tablework.runtime import run_folder
from tablework.streaming.common import collected, table_stream


def _current(rows: DataFrame, root: str) -> DataFrame:
    return epi.current_panel(collected(rows.where(F.col("location").isNotNull() & F.col("date").isNotNull()), root))


def global_daily_stream(spark: SparkSession, folder: str, root: str, glob: str | None = None) -> DataFrame:
    """Daily sums of new cases and deaths over countries, from all deliveries so far."""
    panel = _current(table_stream(spark, folder, "epi_deaths", glob), root)
    return epi.global_daily_of(panel).drop("deathpercentage")


def global_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily global sums maintained by a stream over the case deliveries."""
    return global_daily_stream(spark, base, run_folder(spark, "epi_global_daily_stream"))


def running_vaccinations_stream(spark: SparkSession, folder: str, root: str, glob: str | None = None) -> DataFrame:
    """Running vaccinations per location and day, from all deliveries so far.

    The window runs per location over at most one row per day.
    """
    panel = _current(table_stream(spark, folder, "epi_vaccinations", glob), root)
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.select(
        "location", "date", "new_vaccinations", F.sum("new_vaccinations").over(so_far).alias("rolling_vaccinations")
    ).orderBy("location", "date")


def running_vaccinations(spark: SparkSession, base: str) -> DataFrame:
    """Running vaccinations maintained by a stream over the vaccination deliveries."""
    return running_vaccinations_stream(spark, base, run_folder(spark, "epi_running_vaccinations_stream"))


GLOBAL_DAILY_SQL = f"""
SELECT date, SUM(new_cases) AS total_cases, SUM(new_deaths) AS total_deaths
FROM {epi.DEATHS_PANEL_SQL} WHERE continent IS NOT NULL GROUP BY date
"""
RUNNING_VACCINATIONS_SQL = f"""
SELECT location, date, new_vaccinations,
       SUM(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS rolling_vaccinations
FROM {epi.VACC_PANEL_SQL}
"""
