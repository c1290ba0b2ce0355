"""Report plans: functions from input DataFrames to report DataFrames.

Each report that can be stated as plain SQL also ships that statement as a
``<report>.sql`` file beside its code; the tests run it in DuckDB over the
same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement that states what report ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
