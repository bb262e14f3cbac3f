"""DuckDB reference queries that independently compute each plan's expected output from the input tables.

`<module>/<plan>.sql` corresponds to the plan of the same name, and the tests compare their results.
The files in `shared/` are reusable common table expressions (CTEs) that queries reference by name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "shared"
    )


def load_statement(plan: str) -> str:
    """Load a plan's reference query, including its shared CTEs."""
    (path,) = _SQL_DIR.glob(f"*/{plan}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query needs, in dependency order."""
    cte_paths = {path.stem: path for path in _SQL_DIR.glob("shared/*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in cte_paths and name not in ctes:
                cte_sql = cte_paths[name].read_text(encoding="utf-8")
                collect_ctes(cte_sql)
                ctes[name] = cte_sql

    collect_ctes(query)
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
