"""Reference DuckDB SQL that defines each job's expected output from the raw tables.

The files in ``sql`` are written for clarity rather than speed. They document the jobs, and the
tests compare each job with its definition. A first line such as ``-- uses: a, b as c`` declares
the other definitions that a file depends on, with optional aliases.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_definitions(*folders: Path) -> dict[str, str]:
    """Load each definition as a self-contained SQL statement, keyed by file stem."""
    files = [
        file
        for folder in folders or [SQL_FOLDER]
        for file in sorted(folder.glob("*.sql"))
    ]
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def resolve_ctes(reference: str) -> dict[str, str]:
        name, _, alias = reference.partition(" as ")
        uses_match = re.match(r"-- uses: (.*)", sql_by_name[name])
        dependencies = [
            resolve_ctes(dep)
            for dep in (uses_match[1].split(", ") if uses_match else [])
        ]
        return {
            cte_name: sql for ctes in dependencies for cte_name, sql in ctes.items()
        } | {alias or name: sql_by_name[name]}

    def build_statement(name: str) -> str:
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in resolve_ctes(name).items()
        )
        return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
