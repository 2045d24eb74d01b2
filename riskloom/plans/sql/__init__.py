"""Reference SQL (DuckDB) stating what several jobs return.

Each ``<job>.sql`` file is the body of one query over views named after the
tables (``loan_applications``, ``risk_models``, ``risk_model_nodes``,
``application_csv_lines``).  Shared steps live in ``_<name>.sql`` files and
are prepended as common table expressions; a body may start with further
``, name AS (...)`` definitions before its final SELECT.
"""

from __future__ import annotations

from importlib import resources

# Shared common table expressions, in dependency order.
SHARED = ["current", "feats", "labels", "split", "feats_long", "walk", "scores", "resolved_test",
          "scored_test", "thresholds", "decided"]


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql(job: str) -> str:
    """Full DuckDB statement for ``job``."""
    ctes = ",\n".join(f"{name} AS (\n{_read('_' + name).strip()}\n)" for name in SHARED)
    return f"WITH RECURSIVE {ctes}\n{_read(job).strip()}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql_all() -> dict[str, str]:
    return {job: reference_sql(job) for job in available()}
