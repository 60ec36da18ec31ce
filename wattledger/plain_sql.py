"""Reference implementations of the jobs in plain, single-node DuckDB SQL.

Each `.sql` file next to the jobs is one SELECT that references landed tables and other SQL files by
name. The queries share no logic with the Spark code, so they serve as an independent test oracle
and as a readable specification.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(directory: Path = Path(__file__).parent) -> dict[str, str]:
    """Read every SQL file under `directory` (the package by default), keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8") for path in directory.rglob("*.sql")
    }


def build_statement(name: str, definitions: Mapping[str, str] | None = None) -> str:
    """Build a self-contained statement for `name`, with its transitive dependencies as CTEs."""
    definitions = definitions or load_sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in definitions and relation not in ctes:
            for dependency in _RELATION_PATTERN.findall(definitions[relation]):
                add_cte(dependency)
            ctes[relation] = definitions[relation]

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
