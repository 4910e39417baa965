"""DuckDB SQL stating what each job returns, written the literal way.

Each ``<job>.sql`` runs over views named after the tables (``ratings``,
``movies``, ``rating_requests``, ...).  Tests compare the Spark jobs with
them; the SQL is never used to compute results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
