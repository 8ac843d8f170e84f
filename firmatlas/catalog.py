"""Specifications of the registry's datasets: archive names, fields and types."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

# Strings treated as null when they match the entire field, in addition to the empty string.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FIELD_TYPES = ("string", "int", "double", "date")
PARTITION_COLUMNS = ("year", "month")


@dataclass(frozen=True, eq=False)
class Dataset:
    """Specification of a registry table and its source archives.

    ``fields`` maps each column to its type, in record order. The archives are named
    ``stem``, optionally followed by a shard number; a ``sharded`` dataset always has one.
    """

    name: str
    stem: str
    fields: Mapping[str, str]
    sharded: bool = False
    null_words: tuple[str, ...] = NULL_TOKENS

    def __post_init__(self) -> None:
        for identifier in (self.name, self.stem, *self.fields):
            if not (identifier.isascii() and identifier.isidentifier()):
                raise ValueError(
                    f"{identifier!r} in dataset {self.name!r} is not a plain identifier"
                )
        if not self.fields or set(self.fields) & set(PARTITION_COLUMNS):
            raise ValueError(
                f"dataset {self.name!r} needs fields other than year and month"
            )
        for column, data_type in self.fields.items():
            if data_type not in FIELD_TYPES:
                raise ValueError(
                    f"{self.name}.{column} has the unknown type {data_type!r}; use one of {FIELD_TYPES}"
                )

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> str:
        """The first column: the company key in the large tables, or the code in the lookup tables."""
        return self.columns[0]

    @property
    def numeric_columns(self) -> list[str]:
        return [
            column
            for column, data_type in self.fields.items()
            if data_type in ("int", "double")
        ]

    @property
    def raw_schema(self) -> str:
        return _build_schema_ddl(dict.fromkeys(self.fields, "string"))

    @property
    def typed_schema(self) -> str:
        return _build_schema_ddl(self.fields)

    @property
    def first_archive(self) -> str:
        """The archive expected in every month. The source site may list any number of additional shards."""
        return f"{self.stem}0" if self.sharded else self.stem


def _build_schema_ddl(fields: Mapping[str, str]) -> str:
    return (
        ", ".join(f"`{column}` {data_type}" for column, data_type in fields.items())
        + ", year int, month int"
    )


def datasets_from_json(json_text: str) -> tuple[Dataset, ...]:
    """Parse dataset specifications of the form ``{table: {"stem": ..., "fields": {column: type}}}``."""
    return tuple(
        Dataset(
            name,
            spec["stem"],
            spec["fields"],
            spec.get("sharded", False),
            tuple(spec.get("null_words", NULL_TOKENS)),
        )
        for name, spec in json.loads(json_text).items()
    )


# Schemas of the published registry files, in field order.
_LOOKUP_FIELDS = {"codigo": "string", "descricao": "string"}

ACTIVITIES = Dataset("cnaes", "Cnaes", _LOOKUP_FIELDS)
MUNICIPALITIES = Dataset("municipios", "Municipios", _LOOKUP_FIELDS)
LEGAL_FORMS = Dataset("naturezas_juridicas", "Naturezas", _LOOKUP_FIELDS)
ROLES = Dataset("qualificacoes_de_socios", "Qualificacoes", _LOOKUP_FIELDS)
COUNTRIES = Dataset("paises", "Paises", _LOOKUP_FIELDS)

TAX_REGIMES = Dataset(
    "dados_do_simples",
    "Simples",
    {
        "cnpj_basico": "string",
        "opcao_pelo_simples": "string",
        "data_de_opcao_pelo_simples": "date",
        "data_de_exclusao_do_simples": "date",
        "opcao_pelo_mei": "string",
        "data_de_opcao_pelo_mei": "date",
        "data_de_exclusao_do_mei": "date",
    },
)

COMPANIES = Dataset(
    "empresas",
    "Empresas",
    {
        "cnpj_basico": "string",
        "razao_social": "string",
        "natureza_juridica": "string",
        "qualificacao_do_responsavel": "string",
        "capital_social_da_empresa": "double",
        "porte_da_empresa": "string",
        "ente_federativo_responsavel": "string",
    },
    sharded=True,
)

ESTABLISHMENTS = Dataset(
    "estabelecimentos",
    "Estabelecimentos",
    {
        "cnpj_basico": "string",
        "cnpj_ordem": "string",
        "cnpj_dv": "string",
        "identificador_matriz_filial": "string",
        "nome_fantasia": "string",
        "situacao_cadastral": "string",
        "data_situacao_cadastral": "date",
        "motivo_situacao_cadastral": "string",
        "nome_da_cidade_no_exterior": "string",
        "pais": "string",
        "data_inicio_atividade": "date",
        "cnae_fiscal_principal": "string",
        "cnae_fiscal_secundario": "string",
        "tipo_de_logradouro": "string",
        "logradouro": "string",
        "numero": "string",
        "complemento": "string",
        "bairro": "string",
        "cep": "string",
        "uf": "string",
        "municipio": "string",
        "ddd_1": "string",
        "telefone_1": "string",
        "ddd_2": "string",
        "telefone_2": "string",
        "ddd_do_fax": "string",
        "fax": "string",
        "correio_eletronico": "string",
        "situacao_especial": "string",
        "data_da_situacao_especial": "date",
    },
    sharded=True,
)

PARTNERS = Dataset(
    "socios",
    "Socios",
    {
        "cnpj_basico": "string",
        "identificador_socio": "string",
        "nome_do_socio": "string",
        "cpf_cnpj_do_socio": "string",
        "qualificacao_do_socio": "string",
        "data_de_entrada_sociedade": "date",
        "pais": "string",
        "representante_legal": "string",
        "nome_do_representante": "string",
        "qualificacao_do_representante_legal": "string",
        "faixa_etaria": "string",
    },
    sharded=True,
)

CODE_LISTS = (ACTIVITIES, MUNICIPALITIES, LEGAL_FORMS, ROLES, COUNTRIES)
LARGE_DATASETS = (ESTABLISHMENTS, COMPANIES, TAX_REGIMES, PARTNERS)
DATASETS = LARGE_DATASETS + CODE_LISTS


def get_dataset(table_name: str) -> Dataset:
    """Return the built-in dataset named ``table_name``."""
    for dataset in DATASETS:
        if dataset.name == table_name:
            return dataset
    raise ValueError(
        f"{table_name!r} is not one of {[dataset.name for dataset in DATASETS]}"
    )
