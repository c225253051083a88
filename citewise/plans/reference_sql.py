"""Reference SQL (DuckDB dialect) stating what some queries return.

Each query's SQL lives in ``sql/<query>.sql`` beside the jobs; files starting
with '_' are shared fragments, inserted where a query writes ``{{fragment}}``.
The SQL reads the input tables under their own names, so it can be run over
the same Parquet files to check the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files("citewise.plans").joinpath("sql", f"{name}.sql").read_text()


def _expand(sql: str, depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("reference SQL fragments nest too deeply")

    def sub(m: re.Match) -> str:
        body = "\n".join(line for line in _read("_" + m.group(1)).splitlines() if not line.startswith("--"))
        return "(\n" + _expand(body, depth + 1) + "\n)"

    return _PLACEHOLDER.sub(sub, sql)


def query_names() -> list[str]:
    folder = resources.files("citewise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The expanded DuckDB SQL of query ``name``."""
    return _expand(_read(name))


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in query_names()}
