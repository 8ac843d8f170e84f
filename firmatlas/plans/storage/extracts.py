"""Self-contained regional extracts, for users who need one region and cannot store the full registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
)

from firmatlas import catalog, defaults
from firmatlas.catalog import Dataset
from firmatlas.functions.identifiers import activity_codes
from firmatlas.functions.labels import is_headquarters
from firmatlas.functions.periods import validate_year_month
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.operators.paths import reachable
from firmatlas.plans.partners.ties import ownership_links
from firmatlas.session import run_concurrently
from firmatlas.sources.folders import new_folder_path
from firmatlas.sources.registry import Registry
from firmatlas.sources.tables import overwrite_month
from firmatlas.sources.workspace import save, saving_for_now

# Single-valued code columns, by code list. Activity codes can be multi-valued and are handled separately.
CODE_COLUMNS = {
    catalog.MUNICIPALITIES: ("municipio",),
    catalog.COUNTRIES: ("pais",),
    catalog.LEGAL_FORMS: ("natureza_juridica",),
    catalog.ROLES: (
        "qualificacao_do_responsavel",
        "qualificacao_do_socio",
        "qualificacao_do_representante_legal",
    ),
}


def _referenced_codes(rows: DataFrame) -> DataFrame:
    """Return the codes referenced by ``rows``, as ``list`` and ``codigo`` columns."""
    code_refs = [
        struct(lit(code_list.name).alias("list"), col(name).alias("codigo"))
        for code_list, column_names in CODE_COLUMNS.items()
        for name in column_names
        if name in rows.columns
    ]
    code_refs = array(*code_refs).cast("array<struct<list: string, codigo: string>>")
    if "cnae_fiscal_principal" in rows.columns:
        list_name = lit(catalog.ACTIVITIES.name).alias("list")
        code_refs = concat(
            code_refs,
            transform(
                activity_codes(), lambda code: struct(list_name, code.alias("codigo"))
            ),
        )
    return rows.select(inline(code_refs))


def regional_registry_extract(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    state: str = "MG",
    output: str | None = None,
) -> DataFrame:
    """Write one state's subset of a month as nine typed tables, and return row counts by table and key.

    The extract covers companies with an establishment in ``state`` and all their direct and indirect
    owners. It includes their company, tax-regime and partner rows, their establishments in the state,
    their headquarters in any state, and the codes these rows reference. Rows are neither modified nor
    deduplicated, and ``output`` can be used as the ``source`` of any job.
    """
    registry, output = Registry(spark, source).at(
        *validate_year_month(year, month)
    ), output or new_folder_path(spark, "extract")
    in_state = col("uf") == state

    def write_extract(dataset: Dataset, rows: DataFrame) -> DataFrame:
        rows = rows.select(*dataset.columns).sortWithinPartitions(dataset.key)
        return overwrite_month(rows, f"{output}/{dataset.name}", year, month)

    with saving_for_now(spark, "extract"):
        in_state_companies = (
            registry.keyed(catalog.ESTABLISHMENTS)
            .filter(in_state)
            .selectExpr("cnpj_basico AS node")
        )
        selected_companies = reachable(
            ownership_links(registry).selectExpr("cnpj_basico AS a", "owner AS b"),
            in_state_companies,
        )

        def extract_company_rows(dataset: Dataset) -> DataFrame:
            rows = registry.keyed(dataset)
            if dataset is catalog.ESTABLISHMENTS:
                rows = rows.filter(in_state | is_headquarters())
            return write_extract(
                dataset,
                skew_safe_join(
                    rows, selected_companies, {"cnpj_basico": "node"}, "semi"
                ),
            )

        def extract_code_list(dataset: Dataset) -> DataFrame:
            required_codes = referenced_codes.filter(
                col("list") == dataset.name
            ).select("codigo")
            return write_extract(
                dataset, registry.keyed(dataset).join(required_codes, "codigo", "semi")
            )

        large_tables = run_concurrently(
            spark, extract_company_rows, catalog.LARGE_DATASETS
        )
        referenced_codes = save(
            union_by_name(map(_referenced_codes, large_tables)).distinct()
        )
        written_tables = zip(
            catalog.DATASETS,
            large_tables
            + run_concurrently(spark, extract_code_list, catalog.CODE_LISTS),
        )
    keys = union_by_name(
        rows.select(
            lit(dataset.name).alias("dataset"), col(dataset.key).alias("key_value")
        )
        for dataset, rows in written_tables
    )
    return keys.groupBy("dataset", "key_value").agg(count("*").alias("row_count"))
