"""DuckDB SQL that states the result of some jobs over the raw input tables
(views named as the tables); the tests compare each job with its SQL."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_for(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
