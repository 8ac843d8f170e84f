"""Registry codes and their display labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from firmatlas.functions.parsing import sql_text

# Official labels for registration status and company size.
STATUS_LABELS = {
    "01": "Nula",
    "02": "Ativa",
    "03": "Suspensa",
    "04": "Inapta",
    "08": "Baixada",
}
SIZE_LABELS = {
    "00": "Não informado",
    "01": "Micro empresa",
    "03": "Empresa de pequeno porte",
    "05": "Demais",
}

ACTIVE, UNFIT, CLOSED = "02", "04", "08"
HEADQUARTERS = "1"
CORPORATE_PARTNER = "1"
PERSONAL_PARTNER = "2"
FOREIGN_PARTNER = "3"
REGIMES = ("simples", "mei")


def _map_code_to_label(col_name: str, labels: Mapping[str, str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {sql_text(code)} THEN {sql_text(label)}"
        for code, label in labels.items()
    )
    return expr(f"CASE `{col_name}` {when_clauses} END")


def status_label(col_name: str = "situacao_cadastral") -> Column:
    """Map a registration status code to its label. Unknown codes, including an unpadded ``2``, map to null."""
    return _map_code_to_label(col_name, STATUS_LABELS)


def size_label(col_name: str = "porte_da_empresa") -> Column:
    """Map a company size code to its label. Unknown codes map to null."""
    return _map_code_to_label(col_name, SIZE_LABELS)


def has_status(code: str) -> Column:
    return col("situacao_cadastral") == code


def is_active() -> Column:
    return has_status(ACTIVE)


def is_headquarters() -> Column:
    return col("identificador_matriz_filial") == HEADQUARTERS


def is_in_regime(regime: str) -> Column:
    """Return whether a tax-regime row is opted in to ``regime``. The result is never null."""
    return col(f"opcao_pelo_{regime}").eqNullSafe("S")
