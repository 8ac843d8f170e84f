"""Single-company and batch lookups, and their JSON responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
    struct,
    to_json,
)

from firmatlas import defaults
from firmatlas.catalog import ESTABLISHMENTS
from firmatlas.functions.parsing import parse_int_param, parse_request_int
from firmatlas.functions.periods import epoch_millis
from firmatlas.operators.joins import skew_safe_join
from firmatlas.operators.numbering import find_hot_keys, add_row_numbers
from firmatlas.plans.lookup.enrichment import (
    ANY_MONTH_SCOPE,
    LOOKUP_DATASETS,
    RESULT_COLUMNS,
    enrich,
)
from firmatlas.sources.feeds import LOOKUP_REQUESTS
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import leaves_only_its_result, save, save_measured

Parameter = int | str | None
Request = tuple[Parameter, Parameter, str | None]

REQUEST_KEY = ("year", "month", "cnpj_basico")
# A request's year and month can be any integer; values that do not fit yyyyMM give a null period.
REQUESTED_PERIOD_SQL = "CASE WHEN year BETWEEN 0 AND 9999 AND month BETWEEN 0 AND 99 THEN year * 100 + month END"
JSON_OPTIONS = {"ignoreNullFields": "false"}

# Two valid requests, one with an unpadded key and one with a missing month.
EXAMPLE_REQUESTS = (
    (2024, 1, defaults.COMPANY),
    (2023, 12, defaults.COMPANY),
    (2024, 1, "1"),
    (2024, None, defaults.COMPANY),
)


def json_record() -> Column:
    """Build the response struct for an enriched row, with its date in epoch milliseconds."""
    date_column = "data_situacao_cadastral"
    return struct(
        *(
            (
                epoch_millis(date_column).alias(date_column)
                if name == date_column
                else name
            )
            for name in RESULT_COLUMNS
        )
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``year`` and ``month`` as integers, leaving the company key unchanged."""
    return requests.withColumns(
        {name: parse_request_int(name) for name in ("year", "month")}
    )


def establishment_lookup(
    spark: SparkSession,
    source: str,
    year: Parameter = defaults.YEAR,
    month: Parameter = defaults.MONTH,
    cnpj_basico: str | None = defaults.COMPANY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one company's establishments for a month, enriched from the same snapshot.

    Reads typed tables partitioned by month, with the month and key filters pushed down to the
    scans. If ``source`` holds raw extracts, the month is materialized in ``warehouse`` on first
    request and rebuilt only when the extracts change. A null or malformed parameter
    returns no rows.
    """
    registry = Registry(spark, source).at(year, month)
    if registry.is_raw(ESTABLISHMENTS):
        cache_label = f"lookups/{parse_int_param(year)}-{parse_int_param(month)}"
        registry = registry.stored_once(
            LOOKUP_DATASETS,
            partial(registry.store, LOOKUP_DATASETS),
            cache_label,
            warehouse,
        )
    company_registry = registry.for_companies(cnpj_basico)
    return enrich(company_registry.table(ESTABLISHMENTS), company_registry).select(
        *RESULT_COLUMNS
    )


def establishment_lookup_all_snapshots(
    spark: SparkSession,
    source: str,
    year: Parameter = defaults.YEAR,
    month: Parameter = defaults.MONTH,
    cnpj_basico: str | None = defaults.COMPANY,
) -> DataFrame:
    """Look up a company for clients that expect company and lookup table matches from every stored month.

    With k months in each of the five joined tables, each establishment fans out to k^5 rows.
    """
    company_registry = Registry(spark, source).for_companies(cnpj_basico)
    return enrich(
        company_registry.at(year, month).table(ESTABLISHMENTS),
        company_registry,
        ANY_MONTH_SCOPE,
    ).select(*RESULT_COLUMNS)


def _requested_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the enriched establishments for all requests, reading only the requested months."""
    request_keys = parse_requests(LOOKUP_REQUESTS.read(spark, source)).select(
        *REQUEST_KEY
    )
    request_keys, periods = save_measured(
        request_keys.distinct(), collect_set(expr(REQUESTED_PERIOD_SQL))
    )
    registry = Registry(spark, source).during(sorted(periods))
    return enrich(
        skew_safe_join(
            registry.table(ESTABLISHMENTS), request_keys, REQUEST_KEY, "semi"
        ),
        registry,
        wanted=request_keys,
    )


def lookup_batch(spark: SparkSession, source: str) -> DataFrame:
    """Process all distinct requests in ``lookup_requests`` in one pass, each against its own month's snapshot."""
    return _requested_rows(spark, source).drop("cnpj_basico")


@leaves_only_its_result
def lookup_json_pages(
    spark: SparkSession, source: str, page_size: int = 1000
) -> DataFrame:
    """Paginate each distinct request's results into JSON arrays of at most ``page_size`` records.

    Requests with no matches are omitted. Records are sorted by their JSON text. Pages are numbered
    from 1, and only the last may be partial. Supports companies with any number of establishments.
    """
    records = save(
        _requested_rows(spark, source).select(
            *REQUEST_KEY, to_json(json_record(), JSON_OPTIONS).alias("record")
        )
    )
    numbered = add_row_numbers(
        records,
        REQUEST_KEY,
        "position",
        find_hot_keys(records, REQUEST_KEY, 100 * page_size),
    )
    page_number = expr(f"(position - 1) div {page_size} + 1 AS page")
    pages = numbered.groupBy(*REQUEST_KEY, page_number).agg(
        sort_array(collect_list("record")).alias("records")
    )
    return pages.selectExpr(
        *REQUEST_KEY,
        "page",
        "bigint(size(records)) AS record_count",
        "concat('[', array_join(records, ','), ']') AS response",
    )


def lookup_json_response(
    spark: SparkSession, source: str, requests: Sequence[Request] = EXAMPLE_REQUESTS
) -> DataFrame:
    """Return a JSON array of results for each ``(year, month, cnpj_basico)`` request, numbered from 1.

    Null fields are included, and a request with no matches gets ``[]``. Each response is a single
    value that must fit in one task's memory; use ``lookup_json_pages`` for larger companies.
    """
    years = [parse_int_param(year) for year, _, _ in requests]
    months = [parse_int_param(month) for _, month, _ in requests]
    company_keys = [None if key is None else str(key) for _, _, key in requests]
    requests_df = spark.createDataFrame(
        pa.table(
            {
                "request_no": pa.array(range(1, len(requests) + 1), pa.int32()),
                "year": pa.array(years, pa.int32()),
                "month": pa.array(months, pa.int32()),
                "cnpj_basico": pa.array(company_keys, pa.string()),
            }
        )
    )
    periods = {
        year * 100 + month
        for year, month in zip(years, months)
        if year in range(10_000) and month in range(100)
    }
    registry = (
        Registry(spark, source).during(sorted(periods)).for_companies(*company_keys)
    )
    establishments = skew_safe_join(
        registry.table(ESTABLISHMENTS),
        requests_df.select(*REQUEST_KEY),
        REQUEST_KEY,
        "semi",
    )
    results = (
        enrich(establishments, registry)
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("record_count"),
            to_json(collect_list(json_record()), JSON_OPTIONS).alias("response"),
        )
    )
    responses = skew_safe_join(requests_df, results, REQUEST_KEY).fillna(
        {"record_count": 0, "response": "[]"}
    )
    return responses.select("request_no", "record_count", "response")


def lookup_json(
    spark: SparkSession,
    source: str,
    year: Parameter,
    month: Parameter,
    cnpj_basico: str | None,
) -> str:
    """Return the JSON response body for a single lookup, ready for a web handler to send."""
    return (
        lookup_json_response(spark, source, [(year, month, cnpj_basico)])
        .first()
        .response
    )
