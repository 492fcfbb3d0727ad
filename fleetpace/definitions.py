"""Reference definitions of each job's output, written in plain DuckDB SQL.

Each definition is a ``.sql`` file named after the job, next to the job's module. The queries favour
clarity and correctness over performance, and the tests validate the Spark jobs against them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str:
    """Return the reference query over the input tables for ``job`` with default arguments."""
    package = job.__module__.rpartition(".")[0]
    return with_shared_ctes(
        files(package).joinpath(f"{job.__name__}.sql").read_text("utf-8")
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by the reference definitions to ``query``."""
    ctes = files(__package__).joinpath("shared_terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"
