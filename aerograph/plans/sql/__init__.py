"""DuckDB reference SQL stating what each query returns, over views named after
the tables (``graph_vertices``, ``graph_edges``).  Tests compare the Spark plans
with these statements."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
