"""Single-node reference implementations of the jobs in DuckDB SQL.

The statements live in the ``sql`` directory next to each job's module and read the input tables by name.
Jobs never run them. They document the expected results without regard to scale, and tests compare job
output against them. A first line of ``-- uses: a, b`` declares dependencies on other statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"

_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
_ISO_TIMESTAMP_PATTERN = r"'^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$'"
_NUMBER_MACRO = f"if(regexp_full_match((@), {_DECIMAL_PATTERN}) AND isfinite(try_cast(@ AS DOUBLE)), try_cast(@ AS DOUBLE), NULL)"

# Macros for parsing strings, invoked like ``$number(steps)``. Each @ is replaced with the argument.
SQL_MACROS = {
    "number": _NUMBER_MACRO,
    "integer": f"try_cast(round({_NUMBER_MACRO}) AS INTEGER)",
    "epoch": f"if(round({_NUMBER_MACRO}) BETWEEN -62135596800 AND 253402300799, try_cast(round({_NUMBER_MACRO}) AS BIGINT), NULL)",
    "time": f"try_cast(regexp_extract((@), {_ISO_TIMESTAMP_PATTERN}, 1) AS TIMESTAMP)",
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Render the named statement as a single query, with dependencies included as CTEs and macros expanded."""
    cte_bodies: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _find_sql_files()[relation].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        cte_bodies.setdefault(relation, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{body})" for relation, body in cte_bodies.items()
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(
        r"\$(\w+)\(([^()]+)\)",
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        query,
    )
