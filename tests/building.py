"""Builders for small test datasets. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmatlas.catalog import CODE_LISTS, DATASETS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PERIOD_FIELDS = {"year": pa.int32(), "month": pa.int32()}
SCHEMAS = {
    **{
        dataset.name: pa.schema(
            {**dict.fromkeys(dataset.fields, pa.string()), **_PERIOD_FIELDS}
        )
        for dataset in DATASETS
    },
    "source_archives": pa.schema(
        {
            "archive_id": pa.int64(),
            **_PERIOD_FIELDS,
            "archive_name": pa.string(),
            "published_at": _TIMESTAMP_TYPE,
            "http_status": pa.int32(),
            "content": pa.binary(),
        }
    ),
    "load_log": pa.schema(
        {
            "entry_id": pa.int64(),
            "logged_at": _TIMESTAMP_TYPE,
            **_PERIOD_FIELDS,
            "archive_name": pa.string(),
            "event": pa.string(),
            "http_status": pa.int32(),
            "seconds": pa.float64(),
            "error": pa.string(),
        }
    ),
    "lookup_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "requested_at": _TIMESTAMP_TYPE,
            **dict.fromkeys(("year", "month", "cnpj_basico"), pa.string()),
        }
    ),
}
START_TIME = datetime(2023, 12, 31, 22, tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write a table's rows as Parquet. Omitted columns are null, and the snapshot period defaults to 2024-01."""
    default_period = {} if table == "lookup_requests" else {"year": 2024, "month": 1}
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{**default_period, **row} for row in rows], SCHEMAS[table]
        ),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write the given source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def zipped(*members: str, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"PART{len(members) - index}.DAT", text.encode("latin-1"))
    return buffer.getvalue()


def answers(*archives: tuple) -> list[dict]:
    """Build ``source_archives`` rows from (month of 2024, name, content, optional HTTP status) tuples."""
    return [
        {
            "archive_id": archive_id,
            "month": month,
            "archive_name": name,
            "published_at": START_TIME,
            "content": content,
            "http_status": status[0] if status else 200,
        }
        for archive_id, (month, name, content, *status) in enumerate(archives, start=1)
    ]


def entries(*events: tuple) -> list[dict]:
    """Build ``load_log`` rows, one minute apart, from (month of 2024, event, archive name or probe status) tuples."""
    return [
        {
            "entry_id": entry_id,
            "logged_at": START_TIME + timedelta(minutes=entry_id),
            "month": month,
            "event": event,
            "http_status" if event == "probe" else "archive_name": detail,
        }
        for entry_id, (month, event, detail) in enumerate(events, start=1)
    ]


def build_corrupt_archives() -> list[dict]:
    """Build a mix of valid archives and deliberately corrupted ones that covers each failure mode."""
    company_line = (
        '"00000001";"AÇÚCAR; ""DOCE"" LTDA";"2062";"49";"000000001000,50";"01";""\r\n'
    )
    uncompressed_zip = zipped('"01";"RIGHT"\n' * 20, method=zipfile.ZIP_STORED)
    return answers(
        (
            3,
            "Empresas0",
            zipped(company_line * 2 + '\n2;NA;;;-0,5\n"3";"TWO\r\nLINES\\"'),
        ),
        (
            3,
            "Empresas1",
            zipped(company_line + '"4";"X";"";"";"1.000,50"\n' + company_line),
        ),
        (3, "Empresas2", zipped(company_line + "5;X;;;1d;;;surplus\n")),
        (
            3,
            "Empresas3",
            zipped('6;X;;;NULL;;;;""\n', "second;member;is;ignored;for;good;and;all\n"),
        ),
        (3, "Empresas", zipped("")),
        (
            3,
            "Estabelecimentos0",
            zipped(
                "00000001;0001;91;1;PÃO;02;20240229\n00000001;0002;72;2;;08;20230229\n"
            ),
        ),
        (3, "Simples", zipped("00000001;S;20070701;00000000;N;16770921;22620411\n")),
        (3, "Socios0", zipped("00000001;2;ANA \x85;***123456**;49;20200101\n" * 5)),
        (3, "Socios1", zipped(company_line)[:40]),
        (3, "Socios2", zipped()),
        (3, "Socios3", b"<html>Service unavailable</html>"),
        (3, "Socios4", zipped("1;2;X\n"), 503),
        (3, "Socios5", None),
        (3, "Socios6", None, None),
        (3, "Cnaes", zipped('0111301;Panificação\n;no code\n""\n')),
        (3, "Paises", uncompressed_zip.replace(b"RIGHT", b"WRONG", 1)),
        (3, "Avisos", zipped("a;notice\n")),
        (3, "cnaes", zipped("1;wrong case\n")),
        (3, "Cnaes1\n", zipped("1;line break in the name\n")),
        (4, "Cnaes", zipped("0111301;Padaria\n")),
        (4, "Socios0", zipped("00000002;2;BIA\n" * 3)),
        (5, "Cnaes", zipped("0111301;Confeitaria\n")),
        (6, "Municipios", zipped("0001;SÃO JOÃO\n")),
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all tables with low-cardinality random data, so nulls, duplicates, ties and cycles are common."""
    rng = random.Random(seed)
    null_values = [None, "", "NA", "null", "#N/A N/A"]
    months = [
        {"year": year, "month": month}
        for year, month in ((2023, 9), (2023, 12), (2024, 1), (2024, 2), (2024, 4))
    ]
    company_keys = [f"{i:08d}" for i in range(1, 61)]

    def pick(*values, null_rate: float = 0.1):
        return (
            rng.choice(null_values) if rng.random() < null_rate else rng.choice(values)
        )

    def random_key():
        return pick(*company_keys, "0000001", "00000001 ", null_rate=0.04)

    def random_name():
        words = [
            "Café",
            "CAFE",
            "ltda",
            "Panificação",
            "S/A",
            "A",
            "mercado",
            "VRANDOXI",
            'a"b;\\',
            "x\r\ny",
            "ßÿ",
            "-",
            "ı😀",
        ]
        return pick(" ".join(rng.sample(words, rng.randint(1, 3))), " ")

    def random_date():
        valid_date = (
            START_TIME
            - timedelta(
                days=rng.choice(
                    [0, 1, 2, 179, 180, 181, 182, 364, 365, 366, 730, 1900, 4000]
                )
            )
        ).strftime("%Y%m%d")
        return pick(
            *[valid_date] * 12,
            "0",
            "00000000",
            "20230229",
            "16770921",
            "16770922",
            "22620411",
            "22620412",
            "2024011 ",
            "20240101\n",
        )

    def random_code():
        return pick("01", "02", "03", "00", "1")

    def random_activity():
        return pick("5611201", "5620104", "4711302", "0111301", "5", " 5611201")

    def build_table(rows_per_month: int, build_row, periods=months) -> list[dict]:
        rows = [
            {**build_row(), **month} for month in periods for _ in range(rows_per_month)
        ]
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def build_establishment() -> dict:
        return {
            "cnpj_basico": random_key(),
            "cnpj_ordem": pick("0001", "0001", "0002", "00A1", "10001", null_rate=0.03),
            "cnpj_dv": pick("36", "36", "36", "17", "6\n", null_rate=0.03),
            "identificador_matriz_filial": pick("1", "2"),
            "nome_fantasia": random_name(),
            "situacao_cadastral": pick(
                "02",
                "02",
                "02",
                "02",
                "08",
                "08",
                "08",
                "2",
                "01",
                "03",
                *["04"] * (rng.random() < 0.3),
            ),
            "data_situacao_cadastral": random_date(),
            "data_inicio_atividade": random_date(),
            "data_da_situacao_especial": random_date(),
            "pais": random_code(),
            "cnae_fiscal_principal": random_activity(),
            "cnae_fiscal_secundario": pick(
                ",".join(random_activity() or "" for _ in range(rng.randint(1, 4))),
                " , a b ,\t,",
            ),
            "logradouro": pick("São João", "SAO  JOAO", "Flores", "--"),
            "numero": pick("10", "s/n", "S/N"),
            "complemento": pick("SALA  2", "\t"),
            "cep": pick("01001000", "0100|1"),
            "uf": pick("SP", "SP", "sp", "MG", "SP' OR '1'='1"),
            "municipio": random_code(),
            "ddd_1": pick("11", "21"),
            "telefone_1": pick("5550", "5551", null_rate=0.4),
            "ddd_2": pick("11"),
            "telefone_2": pick("5550", "5552"),
            "correio_eletronico": pick(
                " A@b.example ",
                "a@B.example",
                "É@b.example",
                "é@b.example",
                "nobody",
                null_rate=0.4,
            ),
        }

    def build_company() -> dict:
        return {
            "cnpj_basico": random_key(),
            "razao_social": pick(random_name(), "SAME NAME", "SAME NAME", "SAME NAME"),
            "natureza_juridica": pick("01", "01", "01", random_code()),
            "qualificacao_do_responsavel": random_code(),
            "capital_social_da_empresa": pick(
                "1000,50",
                "0001000.5",
                "1000,5",
                "-0,5",
                "+7",
                "0",
                f"{rng.randint(1, 99)},25",
            ),
            "porte_da_empresa": pick("01", "01", "01", "01", "00", "03", "05", "1"),
        }

    def build_tax_regime() -> dict:
        row = {"cnpj_basico": random_key()}
        for regime in ("simples", "mei"):
            row |= {
                f"opcao_pelo_{regime}": pick("S", "N", "s"),
                f"data_de_opcao_pelo_{regime}": random_date(),
                f"data_de_exclusao_do_{regime}": random_date(),
            }
        return row

    def build_partner() -> dict:
        partner_type = pick("1", "2", "3")
        owner_cnpj = rng.choice([*company_keys, "99999999"]) + rng.choice(
            ["000136"] * 9 + ["0001"]
        )
        return {
            "cnpj_basico": random_key(),
            "identificador_socio": partner_type,
            "nome_do_socio": pick(
                "José da Silva", "JOSE  DA SILVA", "Ana", "Bia", "Caio", "***"
            ),
            "cpf_cnpj_do_socio": pick(
                owner_cnpj if partner_type == "1" else f"***{rng.randint(1, 12):06d}**"
            ),
            "qualificacao_do_socio": random_code(),
            "data_de_entrada_sociedade": random_date(),
            "pais": random_code(),
            "qualificacao_do_representante_legal": random_code(),
        }

    def build_code_list(missing_month_index: int) -> list[dict]:
        def build_row() -> dict:
            return {
                "codigo": rng.choice([random_code(), random_activity()]),
                "descricao": pick("Um", "um", "Dois ", null_rate=0.3),
            }

        return build_table(
            7,
            build_row,
            months[:missing_month_index] + months[missing_month_index + 1 :],
        )

    invalid_amount_rows = [
        {**build_company(), **months[1], "capital_social_da_empresa": amount}
        for amount in ("1.000,50", "1d", "5\n", " 5", "Infinity")
    ]
    # Boundary cases: one person exactly at the company limit for an ordinary partner, and one just above it.
    boundary_partners = [
        {
            "cnpj_basico": f"{i:08d}",
            "identificador_socio": "2",
            "nome_do_socio": f"BUSY {company_count}",
            "cpf_cnpj_do_socio": "*",
        }
        for company_count in (50, 51)
        for i in range(50 * company_count, 51 * company_count)
    ]

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(
            minutes=rng.choice([0, 0, 59, 60, 61, 299, 300, 1500, 90_000]),
            seconds=rng.choice([0, 0, 59]),
        )

    log = [
        {
            "entry_id": entry_id,
            "logged_at": random_timestamp(),
            "month": rng.choice([2, 3, 4, 5]),
            "archive_name": rng.choice(
                [
                    None,
                    "Cnaes",
                    "Socios0",
                    "Socios1",
                    "Empresas0",
                    "Empresas1",
                    "Avisos",
                ]
            ),
            "event": rng.choice(
                [
                    "probe",
                    "started",
                    "started",
                    "started",
                    "failed",
                    "failed",
                    "skipped",
                    "loaded",
                ]
            ),
            "http_status": rng.choice([None, 200, 200, 301, 301, 404]),
            "seconds": rng.choice([None, 1.5, 20.25]),
        }
        for entry_id in rng.sample(range(1000), 150)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": random_timestamp(),
            "year": pick(
                "2024",
                "2024",
                " +2024 ",
                "2023",
                "999999999",
                "1234567890",
                "2024.0",
                "2024\n",
                "２０２４",
            ),
            "month": pick("1", "01", "2", "12", "3", "101", "-1", "-99", "jan"),
            "cnpj_basico": rng.choice(
                [random_key(), random_key(), "'; DROP TABLE x; --"]
            ),
        }
        for request_id in range(400)
    ]
    return write_tables(
        folder,
        estabelecimentos=build_table(260, build_establishment),
        empresas=build_table(60, build_company) + invalid_amount_rows,
        dados_do_simples=build_table(50, build_tax_regime),
        socios=build_table(230, build_partner) + boundary_partners,
        **{
            code_list.name: build_code_list(missing_month_index)
            for code_list, missing_month_index in zip(CODE_LISTS, (3, 0, 4, 1, 1))
        },
        source_archives=build_corrupt_archives(),
        load_log=log + rng.sample(log, 20),
        lookup_requests=requests + rng.sample(requests, 40),
    )
