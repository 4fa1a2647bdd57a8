"""DuckDB SQL that states what some queries return, used to check them.

Each `sql/<query>.sql` file reads views named after the tables (game_events,
event_log, ingress_posts, archive_lines, deliveries).  `{valid_events}` stands
for the rows of game_events with a valid ISO-8601 event time.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def sql_for(name: str) -> str:
    """The SQL of one query, with shared fragments filled in."""
    text = _read(name)
    if "{valid_events}" in text:
        fragment = "\n".join(line for line in _read("_valid_events").splitlines() if not line.startswith("--"))
        text = text.replace("{valid_events}", fragment)
    return text


def all_sql() -> dict[str, str]:
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
