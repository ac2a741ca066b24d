"""Plain SQL for the jobs, in DuckDB's dialect.

Each ``sql/<job>.sql`` file states what one job returns in the plainest
form -- every message against every zone, every co-subscriber pair before the
distance test -- so that comparing it with the Spark job checks the job's
join strategies as well as its semantics. The shared definitions (valid
zones, canonical events, nearest zones, visits, ...) live in
``sql/canonical_events.sql``. The SQL runs over views named after the input
tables: ``geo_zones``, ``geo_events`` and ``geo_events_update``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "canonical_events"


def job_sql(name: str) -> str:
    """Full SQL for job ``name``: the shared definitions plus its own query."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    prelude = "\n".join(l for l in prelude.splitlines() if not l.startswith("--"))
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return f"WITH {prelude}\nSELECT * FROM (\n{body}\n) AS q"


def oracle_queries() -> dict[str, str]:
    return {p.stem: job_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PRELUDE}
