"""Jobs built from the operators, one function per report or experiment.

Every job takes a session and the folder holding its input tables. Where a
job's result can be stated in plain SQL, that SQL sits beside it in ``sql/``
under the job's name; the tests run it in DuckDB over the same tables and
compare.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement that states what the job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
