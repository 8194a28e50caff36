"""DuckDB SQL of the batch jobs, one ``<job>.sql`` file per job, over views named
after the tables.  The tests compare each job with its SQL."""

from __future__ import annotations

from importlib import resources


def job_sql() -> dict[str, str]:
    """Job name to SQL text, for every job that has DuckDB SQL."""
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in sorted(folder.iterdir(), key=lambda f: f.name)
        if f.name.endswith(".sql")
    }
