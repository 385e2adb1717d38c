"""By how many days deaths follow cases, and the fatality rate with that delay.

Dividing a day's deaths by the same day's cases understates fatality while cases rise
and overstates it while they fall. Each location's two curves are therefore shifted
against each other until they agree best. A location has one row a day, so its whole
history is a small array in one task, and locations are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.plans.epi import DEATHS_PANEL_SQL, deaths_panel

LONGEST_LAG = 42
LEAST_PAIRS = 30


def _lag_finder(longest: int, least_pairs: int) -> Callable[[pa.Table], pa.Table]:
    """A function from a location's days to its row of the result."""

    def weekly(day: np.ndarray, reported: np.ndarray) -> np.ndarray:
        """420 times the mean over each day and the six before, a whole number as 1 to 7 divide 420."""
        figure = np.full(day.max() + 7, np.nan)
        figure[day + 6] = reported
        week = np.lib.stride_tricks.sliding_window_view(figure, 7)
        known = np.count_nonzero(~np.isnan(week), axis=1)
        return np.where(known > 0, np.nansum(week, axis=1) * (420 // np.maximum(known, 1)), np.nan)

    def find(table: pa.Table) -> pa.Table:
        date = table.column("date").to_numpy()
        day = (date - date.min()).astype("timedelta64[D]").astype(int)
        cases, deaths = (weekly(day, table.column(c).to_numpy().astype(float)) for c in ("new_cases", "new_deaths"))
        best = (None, None, None)
        for lag in range(min(longest, len(cases) - 1) + 1):
            earlier, later = cases[: len(cases) - lag], deaths[lag:]
            both = ~np.isnan(earlier) & ~np.isnan(later)
            x, y = earlier[both], later[both]
            if len(x) < least_pairs or np.ptp(x) == 0 or np.ptp(y) == 0:
                continue
            dx, dy = x - x.mean(), y - y.mean()
            # Rounded, so that equal correlations tie whatever the last bits say.
            r = round(float(dx @ dy / np.sqrt((dx @ dx) * (dy @ dy))), 12)
            if best[1] is None or r > best[1]:
                best = (lag, r, float(100 * y.sum() / x.sum()) if x.sum() else None)
        columns = [[table.column("location")[0].as_py()], *[[v] for v in best]]
        types = (pa.string(), pa.int32(), pa.float64(), pa.float64())
        return pa.table([pa.array(v, t) for v, t in zip(columns, types)], ["location", "lag_days", "correlation", "fatality_percent"])

    return find


def death_lag_of(panel: DataFrame, longest: int = LONGEST_LAG, least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """``location, lag_days, correlation, fatality_percent`` for every country of the current ``panel``.

    Both curves are means over a day and the six before, of the figures reported. A lag
    needs ``least_pairs`` days on which both are known, and neither may be constant;
    without such a lag the three figures are NULL. The shortest of equally good lags is taken.
    """
    countries = panel.where(F.col("continent").isNotNull() & F.col("location").isNotNull() & F.col("date").isNotNull())
    days = countries.select("location", "date", "new_cases", "new_deaths")
    return days.groupBy("location").applyInArrow(
        _lag_finder(longest, least_pairs), "location string, lag_days int, correlation double, fatality_percent double"
    )


def death_lag(spark: SparkSession, base: str) -> DataFrame:
    """The delay between cases and deaths in every country."""
    return death_lag_of(deaths_panel(spark, base))


DEATH_LAG_SQL = f"""
WITH panel AS (SELECT * FROM {DEATHS_PANEL_SQL} WHERE continent IS NOT NULL AND location IS NOT NULL AND date IS NOT NULL),
days AS (
  SELECT location, UNNEST(GENERATE_SERIES(MIN(date)::TIMESTAMP, MAX(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM panel GROUP BY 1
),
curves AS (
  SELECT location, date, AVG(new_cases) OVER week AS cases, AVG(new_deaths) OVER week AS deaths
  FROM days LEFT JOIN panel USING (location, date)
  WINDOW week AS (PARTITION BY location ORDER BY date ROWS 6 PRECEDING)
),
lags AS (
  SELECT d.location, lag, ROUND(CORR(d.deaths, c.cases), 12) AS r, 100 * SUM(d.deaths) / NULLIF(SUM(c.cases), 0) AS fatality
  FROM RANGE({LONGEST_LAG + 1}) l(lag), curves d JOIN curves c ON c.location = d.location AND c.date = d.date - lag::INT
  WHERE d.deaths IS NOT NULL AND c.cases IS NOT NULL
  GROUP BY 1, 2
  HAVING COUNT(*) >= {LEAST_PAIRS} AND MIN(d.deaths) < MAX(d.deaths) AND MIN(c.cases) < MAX(c.cases)
),
best AS (SELECT * FROM lags QUALIFY ROW_NUMBER() OVER (PARTITION BY location ORDER BY r DESC, lag) = 1)
SELECT location, lag::INT, r, fatality FROM (SELECT DISTINCT location FROM panel) LEFT JOIN best USING (location)
"""
