"""Register jobs: each takes (spark, folder of tables) and returns a DataFrame.

Next to many jobs lies a ``.sql`` file: DuckDB SQL over views named like the
tables that states what the job returns, used to check it.
"""

from __future__ import annotations

from importlib import resources

_SQL_PACKAGES = ("unitledger.plans", "unitledger.streaming")


def _sql_files():
    for pkg in _SQL_PACKAGES:
        for p in resources.files(pkg).iterdir():
            if p.name.endswith(".sql"):
                yield p


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables."""
    text = next(p for p in _sql_files() if p.name == f"{name}.sql").read_text(encoding="utf-8")
    # A query may build on the cleaned request log, written once in clean_requests.sql.
    if name != "clean_requests" and "{clean_requests}" in text:
        text = text.replace("{clean_requests}", reference_sql("clean_requests"))
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in _sql_files())
