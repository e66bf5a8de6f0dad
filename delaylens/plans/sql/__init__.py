"""DuckDB statements stating what each report returns, used to test the Spark plans.

``expected_sql(name)`` returns one runnable statement: the published
tables (``published_tables.sql``) as common table expressions, then the
report's own statement over them.  The raw tables are expected as views
named after them.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "published_tables"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PRELUDE)


def expected_sql(name: str) -> str:
    """The full DuckDB statement for report ``name``."""
    lines = [ln for ln in _text(PRELUDE).splitlines() if not ln.startswith("--")]
    return "WITH " + "\n".join(lines) + "\nSELECT * FROM (\n" + _text(name) + "\n) AS report\n"
