"""Reference DuckDB SQL that defines each query's expected result. It is not designed to scale.

The statements live in the ``sql`` folder of the package containing the Spark job. Tests compare the two results.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Build a single SELECT over the input tables, including any statements it references by name as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in _find_sql_files() and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
