"""Reference queries that define each job's expected result in plain DuckDB SQL, not designed to scale.

Each query is stored as ``<job name>.sql`` next to the job's module. Tests check that the job and query results match.
"""

import inspect
from pathlib import Path

from tidewatch.cli import Job

_SHARED_INPUTS_PATH = Path(__file__).with_name("valid_inputs.sql")


def has_sql_definition(job: Job) -> bool:
    return _get_sql_path(job).exists()


def load_sql_definition(job: Job) -> str:
    """Return the job's full reference query. The raw feeds must be registered under their feed names."""
    return with_valid_input_ctes(_get_sql_path(job).read_text())


def with_valid_input_ctes(query: str) -> str:
    """Prepend the shared input CTEs, such as ``readings`` and ``payments``, to ``query``."""
    return f"{_SHARED_INPUTS_PATH.read_text()}SELECT * FROM (\n{query})"


def _get_sql_path(job: Job) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
