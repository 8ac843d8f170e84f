"""Predict which active establishments will become inactive by the next snapshot."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    struct,
)

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, ESTABLISHMENTS, TAX_REGIMES
from firmatlas.functions.identifiers import division
from firmatlas.functions.labels import REGIMES, is_in_regime, is_active, is_headquarters
from firmatlas.functions.periods import following, to_period
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.plans.models.reporting import write_quality_metrics
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry, list_snapshot_periods
from firmatlas.sources.workspace import save_measured, workspace

FEATURES = (
    "log_age",
    "headquarters",
    "has_email",
    "has_phone",
    "has_trade_name",
    "division",
    "uf",
    "log_capital",
    "size",
    "legal_form",
    "log_establishments",
    "in_simples",
    "in_mei",
)
# Feature hashing keeps the model size fixed regardless of the cardinality of the categorical codes.
_HASHED_FEATURES = 4096
# Equivalent to a Gaussian prior of about ±0.3 on each coefficient, which prevents overfitting to
# rare codes. The regularization weakens as the training set grows.
_L2_PENALTY = 10


def _build_features(registry: Registry) -> DataFrame:
    """Build one feature row per active establishment and ``period``, using only that month's data."""
    establishment_features = (
        registry.active_establishments()
        .groupBy("cnpj", "period")
        .agg(
            F.max("cnpj_basico").alias("cnpj_basico"),
            expr(
                "log1p(least(greatest(max(year + month / 12 - year(data_inicio_atividade)), 0), 30)) AS log_age"
            ),
            bool_or(is_headquarters()).alias("headquarters"),
            expr("count(correio_eletronico) > 0 AS has_email"),
            expr("count(telefone_1) > 0 AS has_phone"),
            expr("count(nome_fantasia) > 0 AS has_trade_name"),
            F.max(division()).alias("division"),
            F.max("uf").alias("uf"),
        )
    )
    key_columns = ("cnpj_basico", "period")
    combined = union_by_name(
        [
            registry.keyed(COMPANIES).select(
                *key_columns,
                "capital_social_da_empresa",
                "porte_da_empresa",
                "natureza_juridica",
            ),
            registry.keyed(TAX_REGIMES).select(
                *key_columns,
                *(is_in_regime(regime).alias(regime) for regime in REGIMES),
            ),
            establishment_features.select(*key_columns, "cnpj"),
        ]
    )
    company_features = combined.groupBy(*key_columns).agg(
        expr(
            "log10(least(greatest(max(capital_social_da_empresa), 1), 1e8)) AS log_capital"
        ),
        F.max("porte_da_empresa").alias("size"),
        F.max("natureza_juridica").alias("legal_form"),
        log1p(count("cnpj")).alias("log_establishments"),
        *((count_if(regime) > 0).alias(f"in_{regime}") for regime in REGIMES),
    )
    return skew_safe_join(establishment_features, company_features, key_columns)


def _with_label(df: DataFrame, registry: Registry, periods: list[int]) -> DataFrame:
    """Add the ``lapsed`` label: whether the establishment is present but inactive in the next of ``periods``."""
    grouped = registry.during(periods[1:]).establishments().groupBy("cnpj", "period")
    labels = grouped.agg((count_if(is_active()) == 0).alias("lapsed"))
    df = df.withColumn("next_period", following("period", periods))
    return skew_safe_join(df, labels, {"cnpj": "cnpj", "next_period": "period"})


def _predict_risk(
    train_df: DataFrame, scoring_df: DataFrame, label_counts: Row, model_path: str
) -> DataFrame:
    """Add ``risk`` to ``scoring_df``, using the smoothed base rate if the training data lacks either class."""
    if not 0 < label_counts.lapses < label_counts.known:
        return scoring_df.withColumn(
            "risk", lit((label_counts.lapses + 1) / (label_counts.known + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    train_features = hasher.transform(train_df).selectExpr(
        "features", "double(lapsed) AS label"
    )
    estimator = LogisticRegression(
        regParam=_L2_PENALTY / label_counts.known,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    estimator.fit(train_features).write().overwrite().save(model_path)
    # Reload the model to drop the training summary, which cannot be serialized to executors.
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(scoring_df)
    )
    return scored.withColumn("risk", vector_to_array("probability")[1])


def closure_risk_model(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    output: str | None = None,
) -> DataFrame:
    """Return each active establishment's ``risk`` of being inactive by the next snapshot and its ``lapsed`` label.

    A logistic regression is trained only on outcomes observed up to the given month, to avoid data
    leakage. The next snapshot is the holdout set. The model is saved to ``<output>/model``, and its
    holdout ROC AUC to ``<output>/quality``.
    """
    registry = Registry(spark, source)
    output = output or new_folder_path(spark, "output")
    current_period = to_period(year, month)
    periods = list_snapshot_periods(registry.table(ESTABLISHMENTS))
    train_periods = [period for period in periods if period <= current_period]
    holdout_periods = [period for period in periods if period > current_period][:1]
    label_metrics = struct(
        count("lapsed").alias("known"), count_if("lapsed").alias("lapses")
    )

    with workspace(spark, "examples") as scratch:
        examples, train_counts = scratch.save_measured(
            _with_label(
                _build_features(registry.until(current_period)), registry, train_periods
            ),
            label_metrics,
        )
        scored = _predict_risk(
            examples.filter("lapsed IS NOT NULL"),
            examples.filter(col("period") == current_period),
            train_counts,
            f"{output}/model",
        )
        scored_with_labels = _with_label(
            scored.select("cnpj", "period", "risk"),
            registry,
            [current_period, *holdout_periods],
        )
        predictions, holdout_counts = save_measured(
            scored_with_labels.select("cnpj", "risk", "lapsed"), label_metrics
        )

    auc = None
    if 0 < holdout_counts.lapses < holdout_counts.known:
        holdout_df = predictions.filter("lapsed IS NOT NULL").selectExpr(
            "risk", "double(lapsed) AS label"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            holdout_df
        )
    write_quality_metrics(
        spark,
        output,
        area_under_roc=auc,
        held_out=holdout_counts.known,
        held_out_lapses=holdout_counts.lapses,
    )
    return predictions
