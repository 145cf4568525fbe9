"""Reference SQL for validating query results against a second engine.

Each package keeps these statements, in DuckDB's dialect, in its ``sql`` directory. They are written for
clarity rather than speed, expect a UTC session, and share no code with the Spark plans. A directive such
as ``-- uses: ingest/checked_lines`` includes other statements as CTEs named after their files.
"""

import re
from importlib.resources import files

_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)", re.MULTILINE)


def statement(name: str) -> str:
    """Return the SQL for ``<package>/<file name>`` with its dependencies inlined as CTEs.

    The statement expects views named after the tables in the data directory.
    """
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    body = sql_by_name.pop(name)
    if not sql_by_name:
        return body
    ctes = ",\n".join(
        f"{dependency.partition('/')[2]} AS (\n{sql})"
        for dependency, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    package, _, stem = name.partition("/")
    sql = (files(f"payloom.{package}") / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )
    for dependency in " ".join(_USES_DIRECTIVE.findall(sql)).split():
        _collect_sql_dependencies(dependency, sql_by_name)
    sql_by_name[name] = sql
