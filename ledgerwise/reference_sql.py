"""Reference SQL (DuckDB dialect) stating what each query returns, for testing.

Each ``<query>.sql`` file sits beside the module that computes the query and is
its plain, unfused form, written independently of the Spark plan. The shared
building blocks (the clean ledger, the parsed text lines, the feature table, the
scored predictions and their residuals) are prefixed as common table
expressions. The input tables are expected as views named ``purchases``,
``ledger_lines`` and ``customer_scores``.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
# Shared common table expressions, in dependency order.
_BASE = ["clean_ledger", "parsed_lines", "feature_table", "scored_predictions", "residuals"]
# Queries that return a shared table unchanged.
_SAME_AS_BASE = {"purchases_clean_load": "clean_ledger", "feature_table": "feature_table"}


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def with_clause() -> str:
    """The ``WITH`` clause defining the shared tables."""
    files = _files()
    parts = [f"{name} AS (\n{files[name].read_text().strip()}\n)" for name in _BASE]
    return "WITH " + ",\n".join(parts) + "\n"


def _join(prefix: str, body: str) -> str:
    """Prefix the shared tables, merging a body's own ``WITH`` clause into it."""
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return prefix.rstrip() + ",\n" + stripped[4:].lstrip()
    return prefix + body


def reference_queries() -> dict[str, str]:
    """Query name to complete SQL text, for every query with a reference statement."""
    prefix = with_clause()
    out = {
        name: _join(prefix, path.read_text())
        for name, path in sorted(_files().items())
        if name not in _BASE
    }
    for name, base in _SAME_AS_BASE.items():
        out[name] = prefix + f"SELECT * FROM {base}\n"
    return dict(sorted(out.items()))
