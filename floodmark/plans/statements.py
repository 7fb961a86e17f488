"""Load the ``.sql`` files next to the jobs, which are independent DuckDB reference implementations.

Each file is a single SELECT over the exported tables and assumes a UTC connection time zone. A
``-- uses: a, b`` line declares dependencies on other files, which it can then select from by name.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    return set(_read_sql_files())


def build_statement(name: str) -> str:
    """Build a complete query from ``<name>.sql``, including its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(_read_sql_files()[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{_read_sql_files()[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parents[1].rglob("*.sql")
    }
