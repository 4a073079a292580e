"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its statements in its ``sql`` folder. They use one window per unit and are not tuned for scale,
which keeps them short enough to serve as a specification and as an independent check on the Spark jobs. The directive
``-- uses: a, b as c`` declares a statement's dependencies and aliases ``b`` as ``c`` for subsequent statements.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def build_sql_statement(name: str) -> str:
    """Build a complete statement over the warehouse tables, including its dependencies as CTEs."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                source, _, alias = dependency.partition(" as ")
                add_cte(source)
                if alias:
                    ctes[alias] = f"FROM {source}\n"
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"
