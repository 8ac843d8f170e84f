"""Run user-supplied SQL scripts with bound parameters against the typed tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmatlas.catalog import DATASETS, Dataset
from firmatlas.operators.joins import union_by_name
from firmatlas.sources.registry import Registry

STATEMENTS_DIR = Path(__file__).with_name("statements")

# Two normal parameter sets, and one whose state value is a SQL injection attempt.
EXAMPLE_RUNS = ((2024, 1, "SP"), (2023, 12, "MG"), (2024, 1, "SP' OR '1'='1"))
SEGMENT_RUNS = ((2024, 1), (2023, 12), (2024, None))

# A semicolon is not a delimiter inside raw or regular strings, quoted identifiers, hints or comments (which can nest).
_TOKEN_PATTERN = re.compile(
    r"""[rR]'[^']*' | [rR]"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
        | --[^\n]* | /\*\+.*?\*/ | /\* | \w+ | .""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_TOKEN_PATTERN = re.compile(r"/\*|\*/|.", re.DOTALL)


def register_temp_views(
    spark: SparkSession, source: str, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Register each typed table as a temporary view named after its dataset."""
    registry = Registry(spark, source)
    for dataset in datasets:
        registry.table(dataset).createOrReplaceTempView(dataset.name)


def split_statements(script: str) -> list[str]:
    """Split ``script`` into statements on semicolons and strip comments, preserving quoted text."""
    statements, comment_depth, position = [""], 0, 0
    while position < len(script):
        token = (_COMMENT_TOKEN_PATTERN if comment_depth else _TOKEN_PATTERN).match(
            script, position
        )[0]
        position += len(token)
        if token == "/*" or comment_depth:
            comment_depth += (token == "/*") - (token == "*/")
            statements[-1] += " "
        elif token == ";":
            statements.append("")
        elif not token.startswith("--"):
            statements[-1] += token
    if comment_depth:
        raise ValueError("a comment is left open")
    return [statement.strip() for statement in statements if statement.strip()]


def _force_execution(result: DataFrame) -> None:
    """Execute a query by writing it to the noop sink. Commands run eagerly and are not executed again."""
    if result.columns:
        result.toDF(*(f"c{index}" for index in range(len(result.columns)))).write.save(
            format="noop", mode="append"
        )


def run_script(
    spark: SparkSession,
    name: str,
    parameters: Sequence = (),
    folder: str | Path = STATEMENTS_DIR,
    fetch: bool = True,
) -> DataFrame | None:
    """Run the statements in ``<folder>/<name>.sql`` in order and return the result of the last one.

    ``parameters`` are bound to the ``?`` placeholders of the last statement, never interpolated.
    If ``fetch`` is false, the script runs only for its side effects and returns None. Queries whose
    results are discarded are still fully executed, so an error in one aborts the script.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not the name of a script")
    statements = split_statements((Path(folder) / f"{name}.sql").read_text("utf-8"))
    if not statements:
        raise ValueError(f"the script {name} has no statement")
    for statement in statements[:-1]:
        _force_execution(spark.sql(statement))
    result = spark.sql(statements[-1], args=list(parameters))
    return result if fetch else _force_execution(result)


def parameterized_sql_report(
    spark: SparkSession,
    source: str,
    name: str = "establishments_by_municipality",
    runs: Sequence[Sequence] = EXAMPLE_RUNS,
    folder: str | Path = STATEMENTS_DIR,
) -> DataFrame:
    """Run a stored script once per parameter set and union the results, with a 1-based ``run_no``."""
    register_temp_views(spark, source)
    return union_by_name(
        run_script(spark, name, parameters, folder).select(
            lit(run_number).alias("run_no"), "*"
        )
        for run_number, parameters in enumerate(runs, start=1)
    )


def sql_script_report(
    spark: SparkSession, source: str, runs: Sequence[Sequence] = SEGMENT_RUNS
) -> DataFrame:
    """Report active establishments and their companies by state and company size.

    The script creates two views and runs a query. Each item in ``runs`` is a (year, month) pair;
    a null value matches no rows.
    """
    return parameterized_sql_report(spark, source, "active_segments", runs)
