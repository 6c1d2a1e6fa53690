"""Reference SQL of the queries, one DuckDB file per query.

Each file states what its query returns over views named after the raw
tables (``movie_catalog``, ``rating_log``, ``tag_log``, ``user_factors``,
``movie_factors``, ``api_requests``).  The test suite runs them in DuckDB and
compares the result with the Spark job of the same name.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
