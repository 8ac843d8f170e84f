"""Test models against holdout data and synthetic ground truth. All persons and companies built here are fictitious."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmatlas.plans.models import identities, linkage
from firmatlas.plans.models.closure_risk import closure_risk_model
from firmatlas.plans.models.clusters import municipality_clusters
from firmatlas.plans.models.divisions import activity_from_name
from firmatlas.plans.models.identities import partner_identity_resolution
from firmatlas.plans.models.linkage import link_customers
from firmatlas.plans.models.names import similar_company_names
from firmatlas.plans.models.shell_companies import SIGNAL_WEIGHTS, shell_company_scores
from firmatlas.verification import read_job_sql
from tests.building import read_rows, write_tables
from tests.comparing import assert_same_rows, query, arrow_to_rows

LAPSES_SQL = read_job_sql(closure_risk_model, "next_month_lapses")
DIVISIONS_SQL = read_job_sql(activity_from_name, "company_divisions")
DIVISION_COUNTS_SQL = read_job_sql(municipality_clusters, "division_counts")


def quality(spark, output_dir) -> dict:
    return dict(spark.read.parquet(f"{output_dir}/quality").collect())


def write_modified_tables(source: str, output_dir, transform) -> str:
    """Copy the three model input tables, applying ``transform`` to every row."""
    tables = ("estabelecimentos", "empresas", "dados_do_simples")
    return write_tables(
        output_dir,
        **{
            table: [transform(row) for row in read_rows(source, table)]
            for table in tables
        },
    )


def test_closure_risk_auc_on_holdout_month(spark, large, tmp_path):
    rows = arrow_to_rows(closure_risk_model(spark, large, output=str(tmp_path)))
    assert_same_rows(
        [(cnpj, lapsed) for cnpj, _, lapsed in rows], query(large, LAPSES_SQL)
    )
    positives, negatives = (
        np.array([risk for _, risk, lapsed in rows if lapsed is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.7
    assert quality(spark, tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_closure_risk_ignores_later_months(spark, request, tmp_path, tables):
    source = request.getfixturevalue(tables)
    rows = arrow_to_rows(closure_risk_model(spark, source))
    assert_same_rows(
        [(cnpj, lapsed) for cnpj, _, lapsed in rows], query(source, LAPSES_SQL)
    )
    assert all(0 <= risk <= 1 for _, risk, _ in rows)

    def modify_future_row(row: dict) -> dict:
        is_future = (row["year"], row["month"]) > (2024, 1)
        return (
            row
            | {
                "situacao_cadastral": "08",
                "porte_da_empresa": "05",
                "opcao_pelo_mei": "S",
            }
            if is_future
            else row
        )

    rerun_rows = arrow_to_rows(
        closure_risk_model(
            spark, write_modified_tables(source, tmp_path, modify_future_row)
        )
    )
    assert_same_rows([row[:2] for row in rerun_rows], [row[:2] for row in rows])


def test_closure_risk_without_history_is_one_half(spark, tmp_path):
    source = write_tables(
        tmp_path, estabelecimentos=[{"cnpj_basico": "1", "situacao_cadastral": "02"}]
    )
    assert arrow_to_rows(closure_risk_model(spark, source)) == [("1", 0.5, None)]


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_activity_from_name(spark, request, tmp_path, tables):
    source = request.getfixturevalue(tables)
    companies = query(source, DIVISIONS_SQL)
    train_counts = Counter(
        division for key, division in companies if key[-1] not in "01"
    )
    rows = arrow_to_rows(
        activity_from_name(spark, source, output=str(tmp_path / "model"))
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [company for company in companies if company[0][-1] in "01"],
    )
    assert {row[2] for row in rows} <= train_counts.keys()
    if len(rows) >= 100:
        accuracy = np.mean([actual == predicted for _, actual, predicted in rows])
        assert accuracy >= 0.3 + np.mean(
            [row[1] == train_counts.most_common(1)[0][0] for row in rows]
        )
        assert quality(spark, tmp_path / "model")["accuracy"] == pytest.approx(accuracy)

    def mask_holdout_label(row: dict) -> dict:
        should_mask = (row["cnpj_basico"] or "").endswith(("0", "1")) and (
            row.get("cnae_fiscal_principal") or ""
        ).strip().isdigit()
        return row | {"cnae_fiscal_principal": "9999999"} if should_mask else row

    rerun_rows = arrow_to_rows(
        activity_from_name(
            spark,
            write_modified_tables(source, tmp_path / "hidden", mask_holdout_label),
        )
    )
    assert_same_rows([row[::2] for row in rerun_rows], [row[::2] for row in rows])


def test_activity_from_name_predicts_null_without_training_data(spark, tmp_path):
    source = write_tables(
        tmp_path,
        empresas=[{"cnpj_basico": "10", "razao_social": "--"}],
        estabelecimentos=[
            {
                "cnpj_basico": "10",
                "identificador_matriz_filial": "1",
                "cnae_fiscal_principal": "5611201",
            }
        ],
    )
    assert arrow_to_rows(activity_from_name(spark, source)) == [("10", "56", None)]


def reference_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest cost over ten runs of Lloyd's algorithm with k-means++ initialization."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(60):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tables", ["small", "large", "awkward"])
def test_municipality_clusters_converge_near_reference_cost(spark, request, tables):
    source = request.getfixturevalue(tables)
    counts = defaultdict(Counter)
    for municipality, division, establishments in query(source, DIVISION_COUNTS_SQL):
        counts[municipality][division] = establishments
    rows = sorted(arrow_to_rows(municipality_clusters(spark, source)))
    assert [row[:2] for row in rows] == sorted(
        (municipality, by_division.total())
        for municipality, by_division in counts.items()
        if by_division.total() >= 5
    )

    divisions = sorted(
        {division for by_division in counts.values() for division in by_division}
    )
    points = np.array(
        [
            [counts[municipality][division] / total for division in divisions]
            for municipality, total, *_ in rows
        ]
    )
    labels = np.array([row[2] for row in rows])
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert (assigned_distances**2).sum() <= 1.15 * reference_kmeans_cost(
        points, num_clusters
    ) + 1e-12


@pytest.mark.parametrize(("kinds", "places"), [(0, 0), (1, 1), (4, 12)])
def test_municipality_clusters_with_fewer_distinct_points_than_clusters(
    spark, tmp_path, kinds, places
):
    rows = [
        {
            "cnpj_basico": f"{n}",
            "situacao_cadastral": "02",
            "municipio": f"{municipality}",
            "cnae_fiscal_principal": "47" if n <= municipality % kinds else "56",
        }
        for municipality in range(places)
        for n in range(5)
    ]
    actual = municipality_clusters(
        spark, write_tables(tmp_path, estabelecimentos=rows)
    ).collect()
    assert len(actual) == places and len({row.cluster for row in actual}) == kinds
    assert all(row.distance < 1e-12 for row in actual)


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_similar_company_names_against_all_pairs(spark, request, tables):
    source = request.getfixturevalue(tables)
    names = dict(query(source, read_job_sql(similar_company_names, "name_bearers")))
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
    }
    expected = {
        (a, b, similarity, names[a], names[b])
        for a, b in itertools.combinations(sorted(names), 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.8
    }
    actual = arrow_to_rows(similar_company_names(spark, source))
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= len(
        expected
    ) - math.ceil(0.02 * len(expected))


# Each list holds one person's partner records as (company, name, number).
PERSONS = [
    [
        ("1", "Marília dos Santos Teixeira", "***111111**"),
        ("2", "MARILIA  SANTOS TEIXEIRA", "**111111**"),
        ("3", "MARILIA TEIXEIRA", "***111111**"),
        ("4", "MARLIA DOS SANTOS TEIXEIRA", "***111111**"),
        ("5", "MARILIA DOS SANTOS TEXIEIRA", "***111111**"),
        ("6", "MARILIA DOS SANTOS TEIXEIRA; FILIAL", "***111111**"),
        ("1", "MARILIA DOS SANTOS TEIXEIRA", None),
        ("2", "NULL", "***111111**"),
    ],
    [("7", "MARILIA DOS SANTOS TEIXEIRA", "***222222**")],
    [("8", "MARILIA DOS SANTOS TEIXEIRA", "")],
    [("7", "OTAVIO PRADO NUNES", "***111111**")],
    [("9", "PAULO HENRIQUE LIMA", "***333333**")],
    [("9", "PAULO ROBERTO LIMA", "***333333**")],
    [("9", None, "***333333**")],
    [("9", "ANA LUZ", "***444444**")],
    [("9", "IVA LUZ", "***444444**")],
]


def partner(company: str, name: str | None, number: str | None, **overrides) -> dict:
    return {
        "cnpj_basico": company,
        "identificador_socio": "2",
        "nome_do_socio": name,
        "cpf_cnpj_do_socio": number,
        **overrides,
    }


def test_identity_resolution_merges_name_variants_but_not_distinct_persons(
    spark, tmp_path
):
    ground_truth = {
        f"{person}.{n}": record
        for person, group in enumerate(PERSONS)
        for n, record in enumerate(group)
    }
    # Country is ignored for residents, so that column can carry each row's label through the job.
    rows = [partner(*record, pais=label) for label, record in ground_truth.items()]
    actual = partner_identity_resolution(
        spark, write_tables(tmp_path / "first", socios=rows * 2)
    ).collect()
    assert sorted(row.pais for row in actual) == sorted(ground_truth)
    id_pairs = {(row.pais.split(".")[0], row.person_id) for row in actual}
    assert len(id_pairs) == len({row.person_id for row in actual}) == len(PERSONS)

    new_rows = [
        partner("10", "AMRILIA SANTOS TEIXEIRA", "***111111**", month=2, pais="0.new")
    ]
    rerun_rows = partner_identity_resolution(
        spark, write_tables(tmp_path / "later", socios=rows + new_rows)
    ).collect()
    assert {(row.pais.split(".")[0], row.person_id) for row in rerun_rows} == id_pairs


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_identity_resolution_returns_each_partner_record_once(spark, request, tables):
    source = request.getfixturevalue(tables)
    actual_df = partner_identity_resolution(spark, source)
    expected_sql = read_job_sql(partner_identity_resolution, "person_appearances")
    assert_same_rows(
        actual_df.drop("person_id", "person_name", "matched_by"),
        query(source, expected_sql),
    )
    assert actual_df.filter(
        "person_id IS NULL AND nome_do_socio RLIKE '[A-Za-z]'"
    ).isEmpty()


def test_synthetic_shell_companies_outrank_ordinary_companies(spark, tmp_path):
    shells = [f"F{n:07d}" for n in range(60)]
    ordinary = [f"O{n:07d}" for n in range(40)]
    head_office = {
        "identificador_matriz_filial": "1",
        "situacao_cadastral": "02",
        "cep": "1",
        "logradouro": "RUA",
    }
    short_lived = {
        "situacao_cadastral": "04",
        "data_inicio_atividade": "20230101",
        "data_situacao_cadastral": "20230601",
    }
    top_shell = shells[0]
    source = write_tables(
        tmp_path,
        empresas=[
            {
                "cnpj_basico": key,
                "razao_social": key,
                "capital_social_da_empresa": "0" if key == top_shell else "5000",
            }
            for key in shells + ordinary
        ]
        + [
            {
                "cnpj_basico": top_shell,
                "razao_social": f"FORMER {'ABC'[n]}",
                "year": 2023,
                "month": 12,
            }
            for n in range(3)
        ]
        + [{"cnpj_basico": ordinary[0], "razao_social": "RENAMED LATER", "month": 2}],
        estabelecimentos=[
            {
                **head_office,
                "cnpj_basico": key,
                "numero": "1",
                **(short_lived if key == top_shell else {}),
            }
            for key in shells
        ]
        + [{**head_office, "cnpj_basico": key, "numero": key} for key in ordinary],
        socios=[partner(key, "NOMINEE", "***000001**") for key in shells]
        + [partner(key, f"OWNER {key}", "***000002**") for key in ordinary]
        + [
            partner(a, "HOLDING", f"{b}000100", identificador_socio="1")
            for a, b in itertools.permutations(shells[:2])
        ],
    )
    actual = {
        row.cnpj_basico: (row.rank, row.score)
        for row in shell_company_scores(spark, source).collect()
    }
    assert actual == {
        top_shell: (1, 100),
        shells[1]: (2, 70),
        **dict.fromkeys(shells[2:], (3, 50)),
        **dict.fromkeys(ordinary, (61, 0)),
    }


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_each_company_has_one_score_equal_to_sum_of_signals(spark, request, tables):
    source = request.getfixturevalue(tables)
    actual = shell_company_scores(spark, source).collect()
    assert_same_rows(
        [(row.cnpj_basico, row.razao_social) for row in actual],
        query(source, "SELECT * FROM month_names"),
    )
    for row in actual:
        assert row.score == sum(row[signal] for signal in SIGNAL_WEIGHTS) and all(
            0 <= row[signal] <= weight for signal, weight in SIGNAL_WEIGHTS.items()
        )
        assert row.rank == 1 + sum(other.score > row.score for other in actual)


def resolve_person_groups(spark, source_dir, rows: list[dict]) -> list[set]:
    resolved = partner_identity_resolution(
        spark, write_tables(source_dir, socios=rows)
    ).collect()
    return [
        {row.cnpj_basico for row in resolved if row.person_id == person_id}
        for person_id in {row.person_id for row in resolved}
    ]


def test_ambiguous_short_names_and_conflicting_ages_do_not_match(spark, tmp_path):
    names = [
        "JOSE CARLOS SILVA",
        "JOSE ROBERTO SILVA",
        "JOSE SILVA",
        "MARIA APARECIDA SOUZA",
        "MARIA APARECIDA LIMA",
        "MARIA APARECIDA",
    ]
    rows = [partner(f"{n}", name, "***123456**") for n, name in enumerate(names)]
    rows += [
        partner(key, "RUI BARROS", "***777777**", faixa_etaria=age)
        for key, age in zip("abc", "349")
    ]
    rows += [
        partner(key, name, "***888888**")
        for key, name in zip("xyz", ["EVA REIS LUZ PAZ", "EVA REIS LUZ", "EVA REIS"])
    ]
    foreign = {"identificador_socio": "3", "pais": "249"}
    rows += [
        partner("f", "JOHN WILLIAMSON", None, **foreign),
        partner("g", "JOHN WILIAMSON", None, **foreign),
    ]
    rows += [
        partner("f", "JOHN WILIAMSON", None, month=2, **foreign),
        partner("h", "JOHN WILLIAMSEN", None, **foreign),
    ]
    assert sorted(map(sorted, resolve_person_groups(spark, tmp_path, rows))) == sorted(
        map(list, [*"012345", "ab", "c", "xyz", "fg", "h"])
    )


def test_identity_resolution_separates_conflicting_initials_and_matches_long_names(
    spark, tmp_path
):
    names_by_cpf = {
        "***111111**": {"a": "JOSE C SILVA", "b": "José C. Silva", "c": "JOSE R SILVA"},
        "***222222**": {
            "d": "ANA PAULA LUZ",
            "e": "ANA P LUZ",
            "f": "ANA LUZ",
            "g": "ANA M LUZ",
        },
        "***333333**": {"h": "RUI T DA PAZ", "i": "RUI DA PAZ"},
        "***444444**": {
            "j": "LONGA " * 1700 + "LIMA",
            "k": "LONGA " * 1700 + "LIMO",
            "l": "LONGA " * 1700 + "REIS",
        },
    }
    rows = [
        partner(key, name, masked_cpf)
        for masked_cpf, names in names_by_cpf.items()
        for key, name in names.items()
    ]
    actual = sorted(
        "".join(sorted(group)) for group in resolve_person_groups(spark, tmp_path, rows)
    )
    assert actual == ["ab", "c", "def", "g", "hi", "jk", "l"]


def test_match_candidates_include_only_similar_names_and_oversized_blocks(spark):
    similar_names = [
        "ANA LIMA",
        "ANA LIMO",
        "RUI PAZ MELO",
        "RUI MELO",
        "EVA REIS NETO",
        "EVA REIS",
    ]
    blocks = {
        "1": [*similar_names, "TOM BRAGA"],
        "2": ["TOM BRAGA", "IVO SA"],
        "3": ["A" * 60, "B" * 60],
        "4": ["C" * 200],
    }
    rows = [
        (f"{block}|{name}", block, name)
        for block, names in blocks.items()
        for name in names
    ]
    actual_df = identities._filter_match_candidates(
        spark.createDataFrame(rows, "spelling string, block string, name string"), 100
    )
    assert_same_rows(
        actual_df, [row for row in rows if row[2] in similar_names or row[1] == "3"]
    )


def test_identity_resolution_precision_and_recall_with_masked_cpf_collisions(
    spark, tmp_path
):
    rng = random.Random(0)
    given_names = (
        "ANA JOSE MARIA PAULO CARLA PEDRO LUCIA BRUNO RITA TIAGO HELENA MARCOS".split()
    )
    surnames = (
        "SILVA SOUZA COSTA PEREIRA ALMEIDA ROCHA GOMES BARBOSA MOURA TEIXEIRA".split()
    )
    rows = []
    for person in range(600):
        words, masked_cpf = [
            *rng.sample(given_names, 2),
            *rng.sample(surnames, 2),
        ], f"***{rng.randrange(60):06d}**"
        name, typo_pos, age = (
            " ".join(words),
            rng.randrange(12),
            f"{rng.randrange(2, 9)}",
        )
        variants = [
            name,
            name.lower(),
            name[:typo_pos] + name[typo_pos + 1 :],
            f"{words[0]} {words[-1]}",
            " ".join(words[:3]),
        ]
        rows += [
            partner(f"{person}.{n}", variant, masked_cpf, faixa_etaria=age)
            for n, variant in enumerate(variants)
        ]
    pair_is_correct = [
        (a.split(".")[0] == b.split(".")[0])
        for group in resolve_person_groups(spark, tmp_path, rows)
        for a, b in itertools.combinations(group, 2)
    ]
    precision = sum(pair_is_correct) / len(pair_is_correct)
    recall = sum(pair_is_correct) / 6000
    assert precision > 0.99 and recall > 0.9, (precision, recall)


def test_linkage_falls_back_to_other_postcodes_only_without_local_candidates(
    spark, tmp_path, monkeypatch
):
    companies = dict(
        zip(
            "12345",
            [
                ("ALFA", "100"),
                ("BETA", "200"),
                ("GAMAS", "300"),
                ("GAMAX", "300"),
                ("GAMA", "9"),
            ],
        )
    )
    source = write_tables(
        tmp_path / "registry",
        empresas=[
            {"cnpj_basico": key, "razao_social": name}
            for key, (name, _) in companies.items()
        ],
        estabelecimentos=[
            {"cnpj_basico": key, "cep": cep, "identificador_matriz_filial": "1"}
            for key, (_, cep) in companies.items()
        ],
    )
    lookups = []
    original_name_keys = linkage._name_keys

    def spy_name_keys(df):
        if "entry" in df.columns:
            lookups.extend(arrow_to_rows(df.select("letters", "cep")))
        return original_name_keys(df)

    monkeypatch.setattr(linkage, "_name_keys", spy_name_keys)
    # A tie within the postcode stays unmatched, even though another postcode has an exact name match.
    expected = [
        ("ALF", "100", "1"),
        ("BET", "998", "2"),
        ("BET", "999", "2"),
        ("GAMA", "300", None),
    ]
    spark.createDataFrame(
        [row[:2] for row in expected], "name string, cep string"
    ).write.parquet(f"{tmp_path}/list")
    assert_same_rows(
        link_customers(spark, source, f"{tmp_path}/list", name="name", postcode="cep"),
        expected,
    )
    assert_same_rows(lookups, [*(row[:2] for row in expected), ("BET", "")])


def test_customers_are_linked_by_name_and_then_by_postcode(spark, tmp_path):
    companies = {
        "1": ("Padaria São João", "100"),
        "2": ("PADARIA SAO JOAO", "200"),
        "3": ("OFICINA BOA LTDA", "300"),
        "4": ("OFICINA BOAS LTDA", "300"),
    }
    source = write_tables(
        tmp_path / "registry",
        empresas=[
            {"cnpj_basico": key, "razao_social": name}
            for key, (name, _) in companies.items()
        ]
        * 2,
        estabelecimentos=[
            {"cnpj_basico": key, "cep": cep, "identificador_matriz_filial": "1"}
            for key, (_, cep) in companies.items()
        ],
    )
    expected = [
        ("padaria so joão", "200", "2"),
        ("PADARIASAO JOAO", "100", "1"),
        ("PADARIA SAO JOAO", "999", None),
        ("OFICINA BOA LTDA", "300", "3"),
        ("OFICINA BOAS LTDX", None, "4"),
        ("ANOTHER FIRM", "300", None),
        (None, "100", None),
    ] * 2
    spark.createDataFrame(
        [row[:2] for row in expected], "name string, cep string"
    ).write.parquet(f"{tmp_path}/list")
    assert_same_rows(
        link_customers(spark, source, f"{tmp_path}/list", name="name", postcode="cep"),
        expected,
    )
