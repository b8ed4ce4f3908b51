"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used as test oracles."""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Return the reference SQL for the query `name`. It reads from views named after the input tables."""
    return (files(__name__) / f"{name}.sql").read_text()
