"""Reference DuckDB SQL for each exact plan, written against views named after the input tables.

The statements favour clear correctness over performance, and the tests compare plan results
against them. A statement can reference the queries in `shared` as tables; they are included as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the plans that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL statement for plan `name`, including the shared CTEs it references."""
    return _with_shared_ctes((_SQL_DIR / f"{name}.sql").read_text())


def _with_shared_ctes(query: str) -> str:
    shared_files = {
        entry.name.removesuffix(".sql"): entry
        for entry in (_SQL_DIR / "shared").iterdir()
    }
    cte_names = sorted(shared_files.keys() & set(re.findall(r"\w+", query)))
    ctes = ",\n".join(
        f"{name} AS (\n{_with_shared_ctes(shared_files[name].read_text())})"
        for name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n" if cte_names else query
