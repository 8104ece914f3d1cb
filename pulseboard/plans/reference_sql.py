"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file reads the source tables as views named after them and
is used by the test suite to check the Spark job of the same name.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_texts() -> dict[str, str]:
    """Job name -> SQL text, for every SQL file shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
