"""Business openings, closures and survival, derived from the dates in a single snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    last,
    lit,
    make_date,
    row_number,
    struct,
    when,
)

from firmatlas import defaults
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.labels import CLOSED, has_status
from firmatlas.functions.periods import validate_year_month
from firmatlas.functions.text import address_key
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.sources.registry import Registry


def _closure_date() -> Column:
    return when(has_status(CLOSED), col("data_situacao_cadastral"))


def openings_and_closures(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Count openings and closures by state and month, with cumulative net change and rolling 12-month openings."""
    establishments = (
        Registry(spark, source)
        .at(year, month)
        .establishments()
        .withColumn("closed_on", _closure_date())
    )
    events = establishments.selectExpr(
        "uf",
        "cnpj",
        "stack(2, true, data_inicio_atividade, false, closed_on) AS (opens, day)",
    )
    events = events.filter("day IS NOT NULL").selectExpr(
        "uf", "trunc(day, 'month') AS month_start", "opens", "cnpj"
    )
    monthly_counts = (
        events.distinct()
        .groupBy("uf", "month_start")
        .agg(count_if("opens").alias("opened"), count_if(~col("opens")).alias("closed"))
    )
    window = Window.partitionBy("uf").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    return monthly_counts.withColumn("net", col("opened") - col("closed")).withColumns(
        {
            "running_net": F.sum("net").over(window),
            "opened_12m": F.sum("opened").over(window.rangeBetween(-11, 0)),
        }
    )


def cohort_survival(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    horizons: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compute establishment survival rates by opening-year cohort and horizon, in 365-day years.

    An establishment is eligible if its horizon ends on or before the first day of the snapshot month.
    Those with no start date, or closed with an end date that is missing or before the start, are excluded.
    """
    year, month = validate_year_month(year, month)
    lifespans = (
        Registry(spark, source)
        .at(year, month)
        .establishments()
        .groupBy("cnpj")
        .agg(
            F.min("data_inicio_atividade").alias("start"),
            bool_or(has_status(CLOSED)).alias("closed"),
            F.min(_closure_date()).alias("finish"),
        )
    )
    eligible = (
        lifespans.filter(
            "start IS NOT NULL AND (closed IS NOT TRUE OR finish >= start)"
        )
        .withColumn("horizon_years", explode(lit(list(horizons))))
        .withColumn("mark", date_add("start", 365 * col("horizon_years")))
        .filter(col("mark") <= make_date(lit(year), lit(month), lit(1)))
    )
    cohorts = eligible.groupBy(
        F.year("start").alias("cohort_year"), "horizon_years"
    ).agg(
        count("*").alias("eligible"),
        expr("count_if(finish IS NULL OR finish > mark) AS survivors"),
    )
    return cohorts.withColumn("survival_rate", col("survivors") / col("eligible"))


def successor_establishments(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    within_days: int = 180,
) -> DataFrame:
    """Match each closure to the first establishment of another company to open at that address afterwards.

    To avoid a many-to-many join of closures and openings, each address is reduced to a timeline of at
    most three rows per day. A window gives each closure date the next opening and the first one after
    that by a different company; one of the two is the successor for any closure on that date.
    """
    establishments = (
        Registry(spark, source)
        .at(year, month)
        .establishments()
        .withColumn("closed_on", _closure_date())
    )
    establishments = establishments.withColumn(
        "address", evaluate_once(address_key())
    ).filter("address IS NOT NULL")
    closures = establishments.filter("closed_on IS NOT NULL").select(
        "address", "closed_on", "cnpj_basico", "cnpj"
    )

    all_openings = establishments.filter(
        "data_inicio_atividade IS NOT NULL"
    ).withColumnRenamed("data_inicio_atividade", "day")
    all_openings = all_openings.groupBy("address", "day", "cnpj_basico").agg(
        F.min("cnpj").alias("cnpj")
    )
    daily_rank = row_number().over(
        Window.partitionBy("address", "day").orderBy("cnpj", "cnpj_basico")
    )
    openings = all_openings.withColumn("place", daily_rank).filter("place <= 2")
    openings = openings.select(
        "address", "day", "place", struct("day", "cnpj", "cnpj_basico").alias("opening")
    )
    closure_dates = closures.selectExpr(
        "address", "closed_on AS day", "0 AS place"
    ).distinct()

    lookahead_window = (
        Window.partitionBy("address")
        .orderBy(desc("day"), desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = union_by_name([openings, closure_dates]).withColumn(
        "next", last("opening", ignorenulls=True).over(lookahead_window)
    )
    next_if_other_company = when(
        col("next.cnpj_basico") != col("opening.cnpj_basico"), col("next")
    )
    timeline = timeline.withColumn(
        "next_other",
        last(next_if_other_company, ignorenulls=True).over(lookahead_window),
    )
    candidates = timeline.filter("place = 0").selectExpr(
        "address", "day AS closed_on", "next", "next_other"
    )

    matched = skew_safe_join(
        closures, candidates, ["address", "closed_on"], "inner"
    ).selectExpr(
        "cnpj AS closed_cnpj",
        "closed_on",
        "if(next.cnpj_basico != cnpj_basico, next, next_other) AS successor",
    )
    within_max_gap = matched.filter(
        datediff("successor.day", "closed_on") <= within_days
    )
    return (
        within_max_gap.groupBy("closed_cnpj", "closed_on")
        .agg(F.min("successor").alias("successor"))
        .selectExpr(
            "closed_cnpj",
            "closed_on",
            "successor.cnpj AS successor_cnpj",
            "successor.day AS opened_on",
            "datediff(successor.day, closed_on) AS gap_days",
        )
    )
