"""Reference SQL definitions of the jobs' results.

A ``.sql`` file next to a job states its logic as literally as possible, in DuckDB's dialect and without regard for
performance. The jobs do not run these files; the tests check each job's output against its definition.
"""

from pathlib import Path


def load_sql_definitions(folder: Path = Path(__file__).parent) -> dict[str, str]:
    """Load the SQL definitions under ``folder`` recursively, keyed by job name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }
