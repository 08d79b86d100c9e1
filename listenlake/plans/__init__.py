"""Named queries with default parameters, each taking a SparkSession and a data folder.

The folder contains both stored tables and landed feeds, and is treated as read-only. Each query
with an exact result has a reference implementation in an adjacent `.sql` file, written in DuckDB
SQL for clarity rather than scale. The tests check that both return the same result.
"""

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `${other}` with the contents of `other.sql`."""
    (path,) = SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    substitutions = {
        identifier: load_sql(identifier) for identifier in template.get_identifiers()
    }
    return template.safe_substitute(substitutions)
