"""A gap-free daily panel for charts, and an audit of where the delivered panel contradicts itself.

Both work on the current panels: one row per location and day. Their windows run per
location over at most one row per calendar day, so they grow with the time span and
not with the number of locations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.scalar import percent
from tablework.plans.epi import DEATHS_PANEL_SQL, VACC_PANEL_SQL, PANEL_KEYS, deaths_panel, vaccinations_panel
from tablework.runtime import run_folder
from tablework.sources.store import publish

# Columns that keep their last known value, by the panel they come from.
CARRIED = ("continent", "population", "total_cases", "total_deaths")
CARRIED_VACCINATIONS = ("people_vaccinated",)
AUDITED = ("cases", "deaths")


def _placed(panel: DataFrame) -> DataFrame:
    """Rows that have a place in a daily panel; those without location or date have none."""
    return panel.where(F.col("location").isNotNull() & F.col("date").isNotNull())


def complete_panel_of(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row for each location and calendar day from its first to its last day in ``deaths``.

    Each figure is the latest one known on that day, whichever day it was reported
    for, and NULL before its first report. Vaccinations reported before the first day of
    ``deaths`` count as well. ``reported`` says whether ``deaths`` has that very day.
    """
    deaths, vaccinations = _placed(deaths), _placed(vaccinations)
    carried = [*CARRIED, *CARRIED_VACCINATIONS]
    types = {f.name: f.dataType for f in [*deaths.schema.fields, *vaccinations.schema.fields]}

    def rows(df: DataFrame, known: tuple[str, ...], reported: bool, inside: bool) -> DataFrame:
        return df.select(
            *PANEL_KEYS, *[(F.col(c) if c in known else F.lit(None).cast(types[c])).alias(c) for c in carried],
            F.lit(reported).alias("reported"), F.lit(inside).alias("inside"),
        )

    spans = deaths.groupBy("location").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("location", F.explode(F.sequence("first", "last")).alias("date"))
    # Every source has at most one row per location and day, so the maximum is its value.
    merged = (
        rows(days, (), False, True).union(rows(deaths, CARRIED, True, True)).union(rows(vaccinations, CARRIED_VACCINATIONS, False, False))
        .groupBy(*PANEL_KEYS).agg(*[F.max(c).alias(c) for c in [*carried, "reported", "inside"]])
    )
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = merged.select(*PANEL_KEYS, *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in carried], "reported", "inside")
    return known.where("inside").select(
        "continent", *PANEL_KEYS, "population", "total_cases", "total_deaths", "people_vaccinated",
        percent("people_vaccinated", "population").alias("vaccinated_percent"), "reported",
    )


def complete_panel(spark: SparkSession, base: str) -> DataFrame:
    """Store the gap-free panel of all locations, aggregates included, and read it back."""
    panel = complete_panel_of(deaths_panel(spark, base), vaccinations_panel(spark, base))
    return publish(panel, run_folder(spark, "epi_complete_panel"), "complete_panel")


COMPLETE_PANEL_SQL = f"""
WITH deaths AS {DEATHS_PANEL_SQL}, doses AS {VACC_PANEL_SQL},
days AS (
  SELECT location, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT location, MIN(date) AS first, MAX(date) AS last FROM deaths GROUP BY 1)
),
known AS (
  SELECT location, date,
    (SELECT arg_max(continent, x.date) FROM deaths x WHERE x.location = d.location AND x.date <= d.date) AS continent,
    (SELECT arg_max(population, x.date) FROM deaths x WHERE x.location = d.location AND x.date <= d.date) AS population,
    (SELECT arg_max(total_cases, x.date) FROM deaths x WHERE x.location = d.location AND x.date <= d.date) AS total_cases,
    (SELECT arg_max(total_deaths, x.date) FROM deaths x WHERE x.location = d.location AND x.date <= d.date) AS total_deaths,
    (SELECT arg_max(people_vaccinated, x.date) FROM doses x WHERE x.location = d.location AND x.date <= d.date)
      AS people_vaccinated
  FROM days d
)
SELECT continent, location, date, population, total_cases, total_deaths, people_vaccinated,
       CAST(people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS vaccinated_percent,
       (location, date) IN (SELECT (location, date) FROM deaths) AS reported
FROM known
"""


def panel_audit_of(deaths: DataFrame) -> DataFrame:
    """``location, date, issue, amount``: one row for each contradiction of a current panel.

    * ``missing day``: no row between the location's first and last day;
    * ``total_... fell``: a total below the latest earlier one, by ``amount`` (negative);
    * ``new_... differs``: a daily figure that exceeds the step of its total since the
      calendar day before by ``amount``. Without all three figures there is no check.
    """
    by_day = Window.partitionBy("location").orderBy("date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    next_to = F.datediff("date", F.lag("date").over(by_day)) == 1
    figures = [f"{kind}_{what}" for what in AUDITED for kind in ("total", "new")]
    compared = _placed(deaths).select(
        *PANEL_KEYS, *figures, F.lead("date").over(by_day).alias("next_date"),
        *[F.last(f"total_{what}", ignorenulls=True).over(earlier).alias(f"known_{what}") for what in AUDITED],
        *[F.when(next_to, F.lag(f"total_{what}").over(by_day)).alias(f"before_{what}") for what in AUDITED],
    )

    def issue(name: str, amount, found):
        return F.when(found, F.struct(F.col("date"), F.lit(name).alias("issue"), amount.alias("amount")))

    checks = []
    for what in AUDITED:
        fell = F.col(f"total_{what}") - F.col(f"known_{what}")
        differs = F.col(f"new_{what}") - (F.col(f"total_{what}") - F.col(f"before_{what}"))
        checks += [issue(f"total_{what} fell", fell, fell < 0), issue(f"new_{what} differs", differs, differs != 0)]
    found = compared.select("location", F.inline(F.array_compact(F.array(*checks))))
    gaps = compared.where(F.datediff("next_date", "date") > 1)
    missing = gaps.select(
        "location", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("date"),
        F.lit("missing day").alias("issue"), F.lit(None).cast("long").alias("amount"),
    )
    return reduce(DataFrame.union, (missing, found))


def panel_audit(spark: SparkSession, base: str) -> DataFrame:
    """Contradictions of the current deaths panel, aggregate locations included."""
    return panel_audit_of(deaths_panel(spark, base))


_FIGURES_SQL = """
SELECT t.location, t.date, 'total_{what} fell' AS issue, t.total_{what} - t.known AS amount
FROM (SELECT *, (SELECT arg_max(total_{what}, x.date) FROM deaths x
                 WHERE x.location = d.location AND x.date < d.date) AS known FROM deaths d) t
WHERE t.total_{what} < t.known
UNION ALL
SELECT t.location, t.date, 'new_{what} differs', t.new_{what} - (t.total_{what} - b.total_{what})
FROM deaths t JOIN deaths b ON b.location = t.location AND b.date = t.date - 1
WHERE t.new_{what} <> t.total_{what} - b.total_{what}
"""
PANEL_AUDIT_SQL = f"""
WITH deaths AS {DEATHS_PANEL_SQL},
days AS (
  SELECT location, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT location, MIN(date) AS first, MAX(date) AS last FROM deaths GROUP BY 1)
)
SELECT location, date, 'missing day' AS issue, CAST(NULL AS BIGINT) AS amount
FROM days ANTI JOIN deaths USING (location, date)
UNION ALL {_FIGURES_SQL.format(what='cases')} UNION ALL {_FIGURES_SQL.format(what='deaths')}
"""
