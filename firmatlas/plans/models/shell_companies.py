"""Rank companies by shell company risk signals. The score prioritizes cases for review; it is not proof."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, PARTNERS, TAX_REGIMES
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.labels import CLOSED, UNFIT, is_in_regime, is_headquarters
from firmatlas.functions.periods import to_period
from firmatlas.functions.text import address_key, fold
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.ownership.network import find_ownership_cycle_members
from firmatlas.plans.partners.ties import PERSON_KEY, individual_partners
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import leaves_only_its_result, save

# Maximum points per signal; the weights sum to 100.
SIGNAL_WEIGHTS = {
    "mass_address": 25,
    "nominee_partner": 25,
    "circular_ownership": 20,
    "odd_capital": 10,
    "quick_changes": 15,
    "short_lived": 5,
}
# (low, high) counts of companies sharing a key: the signal starts above low and saturates at high.
_ADDRESS_RANGE = (3, 30)
_PARTNER_RANGE = (5, 50)
_CHANGES_FOR_MAX_SCORE = 3
_MICRO_CAPITAL_THRESHOLD = 1_000_000


def _build_signal(
    df: DataFrame, signal_name: str, strength_sql: str = "1D"
) -> DataFrame:
    return df.selectExpr("cnpj_basico", f"{strength_sql} AS {signal_name}")


def _shared_key_signal(
    df: DataFrame, key_columns: list[str], signal_name: str, bounds: tuple[int, int]
) -> DataFrame:
    """Build a signal that scales logarithmically with the number of companies sharing a key."""
    low, high = bounds
    df = df.select("cnpj_basico", *key_columns).dropna().distinct()
    shared_keys = df.groupBy(*key_columns).count().filter(col("count") > low)
    return _build_signal(
        skew_safe_join(df, shared_keys, key_columns, "inner"),
        signal_name,
        f"least(ln(count / {low}) / ln({high / low}), 1)",
    )


def _frequent_changes_signal(history: Registry) -> DataFrame:
    """Build a signal that scales with changes of legal name, headquarters address and partners across snapshots."""
    attributes = union_by_name(
        df.select(
            "cnpj_basico",
            "period",
            lit(kind).alias("kind"),
            evaluate_once(attribute).alias("trait"),
        )
        for kind, df, attribute in (
            ("name", history.keyed(COMPANIES), fold("razao_social")),
            ("seat", history.establishments().filter(is_headquarters()), address_key()),
            (
                "partner",
                history.keyed(PARTNERS),
                coalesce("cpf_cnpj_do_socio", fold("nome_do_socio")),
            ),
        )
    ).filter("trait IS NOT NULL")
    intervals = attributes.groupBy("cnpj_basico", "kind", "trait").agg(
        F.min("period").alias("since"), F.max("period").alias("until")
    )
    interval_counts = intervals.groupBy("cnpj_basico", "kind", "since", "until").count()
    # Window partitions stay small: each has at most one row per pair of months.
    window = Window.partitionBy("cnpj_basico", "kind")
    turnover = interval_counts.select(
        "cnpj_basico",
        "kind",
        when(col("since") > F.min("since").over(window), col("count")).alias("came"),
        when(col("until") < F.max("until").over(window), col("count")).alias("went"),
    )
    changes_by_kind = turnover.groupBy("cnpj_basico", "kind").agg(
        expr("greatest(sum(came), sum(went)) AS changes")
    )
    changes = (
        changes_by_kind.groupBy("cnpj_basico")
        .agg(F.sum("changes").alias("changes"))
        .filter("changes > 0")
    )
    return _build_signal(
        changes, "quick_changes", f"least(changes / {_CHANGES_FOR_MAX_SCORE}, 1)"
    )


@leaves_only_its_result
def shell_company_scores(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return each company's ``score`` from 0 to 100, its ``rank``, and the points from each signal.

    The signals are a headquarters address shared by many companies, a partner in many companies,
    circular ownership, capital that is non-positive or too large for a micro business, changes of
    name, headquarters address or partners in the snapshots up to this month, and a headquarters
    closed or declared unfit within a year of opening. Equal scores share a rank.
    """
    registry = Registry(spark, source).at(year, month)
    headquarters = registry.establishments().filter(is_headquarters())
    is_short_lived = col("situacao_cadastral").isin(CLOSED, UNFIT) & expr(
        "datediff(data_situacao_cadastral, data_inicio_atividade) BETWEEN 0 AND 365"
    )
    features = union_by_name(
        [
            registry.keyed(COMPANIES).selectExpr(
                "cnpj_basico",
                "true AS listed",
                "razao_social",
                "capital_social_da_empresa AS capital",
                "porte_da_empresa = '01' AS micro",
            ),
            registry.keyed(TAX_REGIMES).select(
                "cnpj_basico", is_in_regime("mei").alias("micro")
            ),
            _shared_key_signal(
                headquarters.withColumn("address", evaluate_once(address_key())),
                ["address"],
                "mass_address",
                _ADDRESS_RANGE,
            ),
            _shared_key_signal(
                individual_partners(registry),
                list(PERSON_KEY),
                "nominee_partner",
                _PARTNER_RANGE,
            ),
            _build_signal(find_ownership_cycle_members(registry), "circular_ownership"),
            _frequent_changes_signal(
                Registry(spark, source).until(to_period(year, month))
            ),
            _build_signal(headquarters.filter(is_short_lived), "short_lived"),
        ]
    )
    odd_capital_sql = f"double(max(capital) <= 0 OR (bool_or(micro) AND max(capital) >= {_MICRO_CAPITAL_THRESHOLD}))"
    strength_exprs = {
        name: odd_capital_sql if name == "odd_capital" else f"max({name})"
        for name in SIGNAL_WEIGHTS
    }
    companies = features.groupBy("cnpj_basico").agg(
        bool_or("listed").alias("listed"),
        F.max("razao_social").alias("razao_social"),
        *(
            expr(f"int(round({SIGNAL_WEIGHTS[name]} * coalesce({sql}, 0))) AS {name}")
            for name, sql in strength_exprs.items()
        ),
    )
    companies = save(
        companies.filter("listed").withColumn("score", expr(" + ".join(SIGNAL_WEIGHTS)))
    )

    # Rank the 101 possible scores rather than the companies to avoid a global sort.
    score_counts = dict(companies.groupBy("score").count().collect())
    scores = range(sum(SIGNAL_WEIGHTS.values()) + 1)
    rank_literals = ", ".join(
        f"{1 + sum(score_counts.get(higher_score, 0) for higher_score in scores[score + 1 :])}L"
        for score in scores
    )
    return companies.selectExpr(
        f"array({rank_literals})[score] AS rank",
        "cnpj_basico",
        "razao_social",
        "score",
        *SIGNAL_WEIGHTS,
    )
