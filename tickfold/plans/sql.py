"""Load the reference SQL that defines each query's expected result."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

# A line such as "-- uses: usable_ticks" declares the other SQL files that a file depends on.
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Build a self-contained DuckDB statement for `name`, with its dependencies as CTEs.

    The statement reads from views named after the input tables.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
