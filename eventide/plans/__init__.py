"""Ready-made jobs: web logs, broker messages, taxi rides, weather and text.

Each module holds pure ``DataFrame -> DataFrame`` transforms, thin writers
(``run_*``) and ``*_from_tables(spark, folder)`` entry points that read the
archived input tables from a folder.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def portable_sql(name: str) -> str:
    """The result of query ``name`` stated in portable SQL (DuckDB dialect).

    The statement reads the input tables under their own names.  It restates
    the query's rules independently of the Spark plan, so tests can compare
    the two on the same tables.
    """
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def portable_sql_names() -> list[str]:
    """Queries that have a portable SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
