"""DuckDB queries that state what the simpler checks and audits return.

Each ``sql/<job>.sql`` reads the input tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def _folder():
    return resources.files("campaignkit.plans").joinpath("sql")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _folder().iterdir() if p.name.endswith(".sql"))


def reference_sql(job: str) -> str:
    """The DuckDB query for ``job``."""
    body = _folder().joinpath(f"{job}.sql").read_text()
    return "WITH " + body.lstrip()[1:] if body.lstrip().startswith(",") else body
