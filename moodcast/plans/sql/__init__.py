"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each ``<job>.sql`` runs over views named after the landed tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``{{other}}`` stands for another statement's text."""
    text = (HERE / f"{name}.sql").read_text()
    for other in available():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, reference_sql(other).rstrip().rstrip(";"))
    return text


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
