"""Query plans: the dimensional build, analytics, profiling, lap times and checks.

Some queries have a plain-SQL statement of what they return, kept beside
their code as ``<query>.sql``. A statement that starts with a comma
continues the warehouse CTEs of ``warehouse.sql`` (dimensions and fact in
SQL); the others read the raw sources directly. ``sql_statement`` assembles
the full statement.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def sql_statement(name: str) -> str:
    """The complete SQL statement for query ``name`` over the raw source tables."""
    body = _strip_comments(_read(name)).strip()
    if body.startswith(","):
        return _strip_comments(_read("warehouse")).strip() + "\n" + body
    return body


def has_sql_statement(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
