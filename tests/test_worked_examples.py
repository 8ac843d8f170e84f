"""Report tests with hand-computed expected results. All companies and addresses are synthetic."""

from __future__ import annotations

import os
from datetime import date

import pytest

from firmatlas.plans.history.companies import company_history, partner_changes
from firmatlas.plans.history.establishments import status_transitions
from firmatlas.plans.lookup.documents import establishment_documents
from firmatlas.plans.lookup.months import enrich_with_latest_available
from firmatlas.plans.market.companies import company_summary
from firmatlas.plans.market.demography import cohort_survival, successor_establishments
from firmatlas.plans.market.regimes import tax_regime_members_by_year
from firmatlas.plans.models.identities import partner_identity_resolution
from firmatlas.plans.ownership.network import (
    economic_groups,
    ownership_influence,
    ultimate_owners,
)
from firmatlas.sources.folders import shared_folder
from tests.building import write_tables
from tests.comparing import assert_same_rows


def make_establishment(
    key: str,
    opened_on: str,
    closed_on: str | None = None,
    number: str = "1",
    **overrides,
) -> dict:
    status = {
        "situacao_cadastral": "08" if closed_on else "02",
        "data_situacao_cadastral": closed_on,
    }
    address = {"cep": "01000000", "logradouro": "Rua Ação", "numero": number}
    return {
        "cnpj_basico": key,
        "data_inicio_atividade": opened_on,
        **status,
        **address,
        **overrides,
    }


def test_successor_is_first_other_company_opened_at_address_within_180_days(
    spark, tmp_path
):
    rows = [
        make_establishment("A", "20100101", "20200101"),
        make_establishment("A", "20200102", cnpj_ordem="2"),
        make_establishment("B", "20191231"),
        make_establishment("D", "20200111", logradouro="RUA  ACAO"),
        make_establishment("C", "20200111"),
        make_establishment("E", "20100101", "20200101", "2"),
        make_establishment("F", "20200629", number="2"),
        make_establishment("G", "20100101", "20200101", "3"),
        make_establishment("H", "20200630", number="3"),
    ]
    assert_same_rows(
        successor_establishments(spark, write_tables(tmp_path, estabelecimentos=rows)),
        [
            ("A", date(2020, 1, 1), "C", date(2020, 1, 11), 10),
            ("E", date(2020, 1, 1), "F", date(2020, 6, 29), 180),
        ],
    )


def test_cohort_survival_counts_only_establishments_old_enough_for_each_horizon(
    spark, tmp_path
):
    rows = [
        make_establishment("open", "20210301"),
        make_establishment("closed on day 365", "20210301", "20220301"),
        make_establishment("closed on day 366", "20210301", "20220302"),
        make_establishment("closed before it opened", "20210301", "20200101"),
        make_establishment("just a year old", "20230101"),
        make_establishment("too young", "20230102"),
    ]
    assert_same_rows(
        cohort_survival(spark, write_tables(tmp_path, estabelecimentos=rows)),
        [(2021, 1, 3, 2, 2 / 3), (2021, 2, 3, 1, 1 / 3), (2023, 1, 1, 1, 1.0)],
    )


def test_company_history_closes_version_when_record_changes_or_is_missing(
    spark, tmp_path
):
    names = {
        "renamed": ["OLD", "OLD", "NEW", "OLD"],
        "returned": ["SAME", None, "SAME", "SAME"],
    }
    rows = [
        {"cnpj_basico": key, "razao_social": name, "month": month}
        for key, history in names.items()
        for month, name in zip((1, 2, 3, 5), history)
        if name
    ]
    history_df = company_history(spark, write_tables(tmp_path, empresas=rows))
    assert_same_rows(
        history_df.select(history_df.columns[:5]),
        [
            ("renamed", 1, 202401, 202403, "OLD"),
            ("renamed", 2, 202403, 202405, "NEW"),
            ("renamed", 3, 202405, None, "OLD"),
            ("returned", 1, 202401, 202402, "SAME"),
            ("returned", 2, 202403, None, "SAME"),
        ],
    )


def test_tax_regime_members_are_counted_at_year_end_over_any_range(spark, tmp_path):
    memberships = [
        ("A", "19500601", "00000000"),
        ("B", "20201231", "20221231"),
        ("B", "20210101", "20210601"),
        ("C", "", "20210101"),
    ]
    rows = [
        {
            "cnpj_basico": key,
            "data_de_opcao_pelo_simples": start_date,
            "data_de_exclusao_do_simples": end_date,
        }
        for key, start_date, end_date in memberships
    ]
    actual = tax_regime_members_by_year(
        spark, write_tables(tmp_path, dados_do_simples=rows), first_year=1949
    ).collect()
    simples = {row.calendar_year: row[2:] for row in actual if row.regime == "simples"}
    assert len(actual) == 2 * 75 and not any(
        any(row[2:]) for row in actual if row.regime == "mei"
    )
    assert [simples[year] for year in (1949, 1950, 2011, 2020, 2021, 2022, 2023)] == [
        (0, 0, 0),
        (1, 1, 0),
        (1, 0, 0),
        (2, 1, 0),
        (2, 1, 1),
        (1, 0, 1),
        (1, 0, 0),
    ]


def test_document_arrays_are_sorted_and_deduplicated(spark, tmp_path):
    source = write_tables(
        tmp_path,
        estabelecimentos=[
            make_establishment(
                "A", "", cnae_fiscal_principal="5", cnae_fiscal_secundario="7, 5,,1,7"
            ),
            make_establishment("B", ""),
        ],
        cnaes=[{"codigo": "5", "descricao": "five"}],
        socios=[
            {"cnpj_basico": "A", "nome_do_socio": name} for name in ("ZOE", None, "ZOE")
        ],
        dados_do_simples=[
            {"cnpj_basico": "A", "opcao_pelo_simples": flag} for flag in "NS"
        ],
    )
    first, second = establishment_documents(spark, source).orderBy("cnpj").collect()
    assert first.activities == [
        ("5", "five", True),
        ("1", None, False),
        ("7", None, False),
    ]
    assert [partner.nome_do_socio for partner in first.partners] == [
        None,
        "ZOE",
    ] and first.in_simples
    assert (second.in_simples, second.activities, second.partners) == (False, [], [])


@pytest.mark.parametrize(
    "job",
    [
        economic_groups,
        ownership_influence,
        ultimate_owners,
        partner_identity_resolution,
    ],
)
def test_iterative_job_cleans_up_intermediate_checkpoints(spark, awkward, job):
    checkpoint_dir = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(checkpoint_dir))
    assert job(spark, awkward).count() > 0
    assert len(set(os.listdir(checkpoint_dir)) - before) == 1


def test_status_transitions_compare_consecutive_snapshots(spark, tmp_path):
    months = {
        1: ["A02", "B02", "B01", "C02", "D02"],
        3: ["A02", "B02", "B08", "C08", "E2"],
    }
    rows = [
        {"month": n, "cnpj_basico": row[0], "situacao_cadastral": row[1:]}
        for n in months
        for row in months[n]
    ]
    assert_same_rows(
        status_transitions(spark, write_tables(tmp_path, estabelecimentos=rows)).drop(
            "year"
        ),
        [
            (3, "Ativa", "Ativa", 1, 0.25),
            (3, "Ativa", "Baixada", 2, 0.5),
            (3, "Ativa", "absent", 1, 0.25),
            (3, "absent", "unknown", 1, 1.0),
        ],
    )


def test_partner_changes_ignore_name_formatting_but_detect_new_tax_id(spark, tmp_path):
    partners = [
        (1, "José  Luz", "*1*"),
        (2, "JOSE LUZ", "*1*"),
        (1, "Ana", None),
        (2, "Ana", "*2*"),
        (2, "--", "*3*"),
    ]
    rows = [
        {
            "cnpj_basico": "A",
            **dict(zip(("month", "nome_do_socio", "cpf_cnpj_do_socio"), row)),
        }
        for row in partners
    ]
    assert_same_rows(
        partner_changes(spark, write_tables(tmp_path, socios=rows * 2)),
        [(2024, 2, "A", "ANA", "", "left"), (2024, 2, "A", "ANA", "*2*", "joined")],
    )


def test_company_summary_counts_distinct_establishments_and_partners(spark, tmp_path):
    source = write_tables(
        tmp_path,
        empresas=[
            {
                "cnpj_basico": "A",
                "razao_social": "ZETA",
                "capital_social_da_empresa": "9,5",
            },
            {
                "cnpj_basico": "A",
                "razao_social": "ALFA",
                "capital_social_da_empresa": "10",
            },
            {"cnpj_basico": "B"},
        ],
        estabelecimentos=[
            make_establishment(
                "A",
                "20100101",
                cnpj_ordem="1",
                identificador_matriz_filial="1",
                uf="SP",
            ),
            make_establishment("A", "20100101", "20200101", cnpj_ordem="1"),
            make_establishment("A", "20050101", "20200101", cnpj_ordem="2", uf="AC"),
            make_establishment("C", "20000101"),
        ],
        socios=[
            {"cnpj_basico": "A", "nome_do_socio": name, "cpf_cnpj_do_socio": tax_id}
            for name, tax_id in [
                ("Ana", "*1*"),
                ("ANA", "*1*"),
                ("Ana", None),
                (None, "*2*"),
            ]
        ],
        dados_do_simples=[
            {"cnpj_basico": key, "opcao_pelo_simples": flag}
            for key, flag in ("AN", "AS", "Bs")
        ],
    )
    assert_same_rows(
        company_summary(spark, source),
        [
            ("A", "ZETA", 10.0, 2, 1, date(2005, 1, 1), "SP", 2, True),
            ("B", None, None, 0, 0, None, None, 0, False),
        ],
    )


def test_enrichment_uses_latest_available_snapshot_per_key(spark, tmp_path):
    names = [("A", 1, "OLD"), ("A", 3, "TOO LATE"), ("B", 1, "OLD"), ("B", 2, None)]
    source = write_tables(
        tmp_path,
        estabelecimentos=[
            {"cnpj_basico": key, "municipio": "1" * (key == "A"), "month": 2}
            for key in "ABC"
        ],
        empresas=[
            dict(zip(("cnpj_basico", "month", "razao_social"), row)) for row in names
        ],
        municipios=[
            {"codigo": "1", "descricao": name, "month": 2} for name in ("ITU", "JAU")
        ],
    )
    assert_same_rows(
        enrich_with_latest_available(spark, source).drop("cnae", "cnae_period"),
        [
            ("A", "OLD", 202401, "JAU", 202402),
            ("B", None, 202402, None, None),
            ("C", None, None, None, None),
        ],
    )


def test_ownership_influence_converges_with_dangling_owner_score_redistributed(
    spark, tmp_path
):
    edges = [
        {
            "cnpj_basico": owned,
            "identificador_socio": "1",
            "cpf_cnpj_do_socio": "00000002000100",
        }
        for owned in ("00000001", "00000001", "00000002")
    ]
    actual = sorted(
        ownership_influence(spark, write_tables(tmp_path, socios=edges)).collect()
    )
    # The owned company's score s solves s = 0.075 + 0.425 (1 - s).
    assert [row.score for row in actual] == pytest.approx([20 / 57, 37 / 57])
    assert [row.owned_companies for row in actual] == [0, 1]
