"""Tests for lookups, exports and stored SQL scripts, using synthetic companies and addresses."""

from __future__ import annotations

import csv
import json
from collections import Counter, defaultdict
from datetime import date

import pytest

from firmatlas.catalog import DATASETS
from firmatlas.plans.lookup.enrichment import LOOKUP_DATASETS, RESULT_COLUMNS
from firmatlas.plans.lookup.months import enrich_registry_month, export_registry_json
from firmatlas.plans.lookup.requests import (
    establishment_lookup,
    establishment_lookup_all_snapshots,
    lookup_batch,
    lookup_json,
    lookup_json_pages,
    lookup_json_response,
)
from firmatlas.plans.lookup.stored_sql import (
    parameterized_sql_report,
    run_script,
    split_statements,
)
from firmatlas.plans.market.contacts import prospect_list
from firmatlas.sources.registry import Registry
from tests.building import START_TIME, write_rows, write_tables
from tests.comparing import assert_same_rows, query, arrow_to_rows

TABLES = {
    "cnaes": [{"codigo": "0111301", "descricao": "Panificação"}],
    "municipios": [{"codigo": "0001", "descricao": "SÃO JOÃO"}],
    "naturezas_juridicas": [{"codigo": "2062", "descricao": "Limitada"}],
    "dados_do_simples": [
        {"cnpj_basico": "00000001", "opcao_pelo_simples": "S", "opcao_pelo_mei": "N"},
        {"cnpj_basico": "00000003", "opcao_pelo_simples": "S", "opcao_pelo_mei": "S"},
    ],
    "empresas": [
        {
            "cnpj_basico": "00000001",
            "razao_social": "AÇÚCAR LTDA",
            "natureza_juridica": "2062",
            "porte_da_empresa": "01",
        },
        {
            "cnpj_basico": "00000002",
            "razao_social": "BETA SA",
            "natureza_juridica": "9999",
            "porte_da_empresa": "02",
        },
    ],
    "estabelecimentos": [
        {
            "cnpj_basico": "00000001",
            "cnpj_ordem": "0001",
            "cnpj_dv": "91",
            "nome_fantasia": "PÃO BOM",
            "situacao_cadastral": "02",
            "data_situacao_cadastral": "20240115",
            "logradouro": "DAS FLORES",
            "numero": "10",
            "complemento": "SALA 2",
            "cep": "01001000",
            "uf": "SP",
            "municipio": "0001",
            "cnae_fiscal_principal": "0111301",
            "ddd_1": "11",
            "telefone_1": "55550000",
        },
        {
            "cnpj_basico": "00000001",
            "cnpj_ordem": "0002",
            "cnpj_dv": "72",
            "situacao_cadastral": "08",
            "data_situacao_cadastral": "0",
            "logradouro": "DO SOL",
            "numero": "S/N",
            "municipio": "9999",
        },
        {"cnpj_basico": "00000002", "cnpj_ordem": "0001", "situacao_cadastral": "2"},
        {
            "cnpj_basico": "00000003",
            "cnpj_ordem": "0001",
            "cnpj_dv": "05",
            "situacao_cadastral": "04",
        },
    ],
}
PROFILE = {
    "base_cnpj": "00000001",
    "razao_social": "AÇÚCAR LTDA",
    "porte": "Micro empresa",
    "descricao": "Limitada",
    "opcao_pelo_simples": "S",
    "opcao_pelo_mei": "N",
    "num": 1,
}
EXPECTED_RESULTS = {
    "00000001": [
        {
            "cnpj": "00000001000191",
            "nome_fantasia": "PÃO BOM",
            "situacao": "Ativa",
            "data_situacao_cadastral": 1705276800000,
            "endereco": "DAS FLORES 10 SALA 2",
            "cep": "01001000",
            "uf": "SP",
            "telefone": "11 55550000",
            "municipio": "SÃO JOÃO",
            "cnae": "Panificação",
            **PROFILE,
        },
        {
            "cnpj": "00000001000272",
            "situacao": "Baixada",
            "endereco": "DO SOL S/N ",
            "telefone": " ",
            **PROFILE,
        },
    ],
    "00000002": [
        {
            "cnpj": "000000020001",
            "endereco": "  ",
            "telefone": " ",
            "base_cnpj": "00000002",
            "razao_social": "BETA SA",
            "num": 1,
        }
    ],
    "00000003": [
        {
            "cnpj": "00000003000105",
            "situacao": "Inapta",
            "endereco": "  ",
            "telefone": " ",
        }
    ],
    "1": [],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> str:
    """Build a warehouse with the same rows in two monthly partitions."""
    extracts = {
        name: [{**row, "month": month} for row in rows for month in (1, 2)]
        for name, rows in TABLES.items()
    }
    source = write_tables(tmp_path_factory.mktemp("extracts"), **extracts)
    return (
        Registry(spark, source)
        .store(DATASETS, str(tmp_path_factory.mktemp("warehouse")))
        .root
    )


def expected_json_rows(folder: str, condition: str) -> list[tuple]:
    rows = query(
        folder,
        f"SELECT * EXCLUDE (year, month, cnpj_basico) FROM enriched WHERE {condition}",
    )
    return [
        tuple(
            (
                (value - date(1970, 1, 1)).days * 86_400_000
                if isinstance(value, date)
                else value
            )
            for value in row
        )
        for row in rows
    ]


def values_of(record: dict) -> tuple:
    assert tuple(record) == RESULT_COLUMNS
    return tuple(record.values())


@pytest.mark.parametrize("key", EXPECTED_RESULTS)
def test_lookup_json_returns_expected_records(spark, warehouse, key):
    response = lookup_json(spark, warehouse, "2024", "01", key)
    assert "\\u" not in response
    assert_same_rows(
        map(values_of, json.loads(response)),
        [tuple(map(record.get, RESULT_COLUMNS)) for record in EXPECTED_RESULTS[key]],
    )


@pytest.mark.parametrize(
    "asked",
    [
        (None, 1, "00000001"),
        (2024, None, "00000001"),
        (2024, 1, None),
        (2024, "jan", "00000001"),
    ],
)
def test_null_or_malformed_parameter_returns_no_rows(spark, awkward, asked):
    assert establishment_lookup(spark, awkward, *asked).isEmpty()
    assert lookup_json(spark, awkward, *asked) == "[]"


def test_lookup_across_all_snapshots_causes_join_fanout(spark, warehouse):
    rows = establishment_lookup_all_snapshots(spark, warehouse).collect()
    assert Counter(row.cnpj for row in rows) == {
        "00000001000191": 32,
        "00000001000272": 8,
    }
    assert {row.num for row in rows} == set(range(1, 9))


def test_lookup_pushes_down_partition_and_key_filters_without_python_udfs(
    spark, warehouse, capsys
):
    establishment_lookup(spark, warehouse).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("EqualTo(cnpj_basico,00000001)") == 3
    assert (
        sum(
            "PartitionFilters" in line and "= 2024)" in line and "= 1)" in line
            for line in plan.splitlines()
        )
        == 6
    )
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "correio_eletronico" not in plan
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_json_responses_and_export_match_enriched_rows(spark, request, tables):
    folder = request.getfixturevalue(tables)
    conditions = {
        1: "year = 2024 AND month = 1",
        2: "year = 2023 AND month = 12",
        3: "false",
        4: "false",
    }
    responses = lookup_json_response(spark, folder).collect()
    assert sorted(row.request_no for row in responses) == list(conditions)
    for row in responses:
        expected = expected_json_rows(
            folder, f"cnpj_basico = '00000001' AND {conditions[row.request_no]}"
        )
        assert row.record_count == len(expected)
        assert_same_rows(map(values_of, json.loads(row.response)), expected)

    exported_rows = [
        (cnpj, *values_of(json.loads(record)))
        for cnpj, record in arrow_to_rows(export_registry_json(spark, folder))
    ]
    assert_same_rows(
        exported_rows,
        [(row[0], *row) for row in expected_json_rows(folder, conditions[1])],
    )


@pytest.mark.parametrize(
    ("tables", "page_size"), [("small", 1), ("awkward", 7), ("empty", 7)]
)
def test_pagination_returns_each_requested_record_once(
    spark, request, tables, page_size
):
    folder = request.getfixturevalue(tables)
    records, page_sizes_by_key = [], defaultdict(dict)
    for *key, page, record_count, response in arrow_to_rows(
        lookup_json_pages(spark, folder, page_size)
    ):
        page_sizes_by_key[tuple(key)][page] = record_count
        assert record_count == len(json.loads(response))
        records += map(values_of, json.loads(response))
    request_filter = """cnpj_basico IN (
        SELECT cnpj_basico FROM requests r WHERE r.year = enriched.year AND r.month = enriched.month
    )"""
    assert_same_rows(records, expected_json_rows(folder, request_filter))
    for page_sizes in page_sizes_by_key.values():
        assert sorted(page_sizes) == list(range(1, len(page_sizes) + 1))
        assert 1 <= page_sizes.pop(len(page_sizes)) <= page_size and set(
            page_sizes.values()
        ) <= {page_size}


def test_rerun_overwrites_only_target_month_partition(
    spark, warehouse, empty, tmp_path
):
    for job, read in (
        (enrich_registry_month, spark.read.parquet),
        (export_registry_json, spark.read.json),
    ):
        output = str(tmp_path / job.__name__)
        for month in (1, 2, "01"):
            assert job(spark, warehouse, 2024, month, output).count() == 4
        assert_same_rows(read(output).groupBy("month").count(), [(1, 4), (2, 4)])
        assert job(spark, empty, 2024, 1, output).count() == 0
        assert_same_rows(read(output).groupBy("month").count(), [(2, 4)])


def test_custom_sql_uses_typed_tables_and_bound_parameters(spark, warehouse, tmp_path):
    (tmp_path / "dates.sql").write_text(
        "SELECT data_situacao_cadastral FROM estabelecimentos WHERE month = ? AND nome_fantasia = ?"
    )
    report_df = parameterized_sql_report(
        spark,
        warehouse,
        "dates",
        [(1, "PÃO BOM"), (1, "' OR ''='"), (None, "PÃO BOM")],
        tmp_path,
    )
    assert arrow_to_rows(report_df) == [(1, date(2024, 1, 15))]
    with pytest.raises(ValueError):
        run_script(spark, "../dates", folder=tmp_path)


def test_prospect_list_writes_csv_with_header(spark, awkward, tmp_path):
    prospects_df = prospect_list(spark, awkward, output=str(tmp_path))
    written_rows = []
    for path in tmp_path.glob("prospects/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, delimiter=";")
        assert header == prospects_df.columns
        written_rows += [tuple(value or None for value in row) for row in rows]
    assert written_rows
    assert_same_rows(written_rows, prospects_df)


def test_repeated_lookup_writes_nothing_until_extracts_change(spark, tmp_path):
    def run_lookup_and_get_mtimes(*names: str) -> dict:
        if names:
            write_tables(
                tmp_path / "raw",
                estabelecimentos=[
                    {"cnpj_basico": "1", "nome_fantasia": name} for name in names
                ],
            )
        rows = establishment_lookup(
            spark, str(tmp_path / "raw"), 2024, "01", "1", str(tmp_path / "typed")
        ).collect()
        assert not names or sorted(row.nome_fantasia for row in rows) == list(names)
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "typed").rglob("*")
        }

    initial_mtimes = run_lookup_and_get_mtimes("A")
    assert (
        run_lookup_and_get_mtimes()
        == initial_mtimes
        != run_lookup_and_get_mtimes("B", "C")
    )


def test_batch_lookup_scans_only_requested_month_partitions(spark, tmp_path):
    rows = [{"cnpj_basico": "1", "month": month} for month in (1, 2, 3)]
    requests = [
        {
            "request_id": 1,
            "requested_at": START_TIME,
            "year": "2024",
            "month": "02",
            "cnpj_basico": "1",
        }
    ]
    source = write_tables(
        tmp_path / "raw",
        estabelecimentos=rows,
        empresas=rows,
        dados_do_simples=rows,
        lookup_requests=requests,
    )
    typed_root = (
        Registry(spark, source).store(LOOKUP_DATASETS, str(tmp_path / "typed")).root
    )
    write_rows(
        tmp_path / "typed" / "lookup_requests.parquet", "lookup_requests", requests
    )
    # Corrupt the other months' partitions so that scanning any of them fails the test.
    for path in [*(tmp_path / "typed").rglob("month=[13]/*.parquet")]:
        path.write_bytes(b"unreadable")
    assert [
        row.month
        for job in (lookup_batch, lookup_json_pages)
        for row in job(spark, typed_root).collect()
    ] == [2, 2]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = r"""SELECT ';', "a;", `b;` -- c; isn't ?
        ; /* d; /* nested; */ ' */ SELECT /*+ REBALANCE */ 'it\'s;', r'\', 'x'';' ;; -- the end"""
    assert [" ".join(statement.split()) for statement in split_statements(script)] == [
        """SELECT ';', "a;", `b;`""",
        r"""SELECT /*+ REBALANCE */ 'it\'s;', r'\', 'x'';'""",
    ]


def test_run_script_without_fetch_applies_side_effects(spark, tmp_path):
    (tmp_path / "views.sql").write_text(
        "CREATE OR REPLACE TEMP VIEW one AS SELECT 1 AS n; CREATE OR REPLACE TEMP VIEW two AS SELECT n + 1 FROM one;"
    )
    assert run_script(spark, "views", folder=tmp_path, fetch=False) is None
    assert arrow_to_rows(spark.table("two")) == [(2,)]


@pytest.mark.parametrize("fetch", [True, False])
def test_failing_query_aborts_script_even_if_result_is_not_fetched(
    spark, tmp_path, fetch
):
    guard_sql = (
        "SELECT 1 AS n, 1 AS n, assert_true(id < 9999, 'guard') FROM range(10000)"
    )
    (tmp_path / "guarded.sql").write_text(
        f"{guard_sql}; CREATE TEMP VIEW never AS SELECT 1; SELECT 1"
        if fetch
        else guard_sql
    )
    with pytest.raises(Exception, match="guard"):
        run_script(spark, "guarded", folder=tmp_path, fetch=fetch)
    assert not spark.catalog.tableExists("never")


def test_run_script_executes_each_statement_once(spark, tmp_path):
    (tmp_path / "fill.sql").write_text(
        f"""CREATE TABLE filled (n int) USING parquet LOCATION '{tmp_path}/filled';
            INSERT INTO filled VALUES (1); SHOW TABLES; SELECT NULL, INTERVAL 1 DAY; DROP TABLE filled"""
    )
    run_script(spark, "fill", folder=tmp_path, fetch=False)
    assert arrow_to_rows(spark.read.parquet(f"{tmp_path}/filled")) == [(1,)]
