"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

Each file in a `sql` folder defines a relation of the same name and may select from the input tables or
from other such relations. The tests compare each job's output with the matching reference query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}

# Macros available to the SQL files. Each takes a column and, where needed, a JSON path. DuckDB's JSON
# parser accepts trailing commas and non-finite numbers, which `strict_type` rejects.
_SQL_MACROS = {
    "object_in": "(CASE WHEN strict_type({0}) = 'OBJECT' THEN {0} END)",
    "strict_type": r"""(CASE WHEN NOT regexp_matches(regexp_replace({0}, '"([^"\\]|\\.)*"', '""', 'g'),
        '(?i),\s*[\]}}]|nan|inf') THEN try(json_type({0})) END)""",
    "string_at": "(CASE WHEN json_type({0}, {1}) = 'VARCHAR' THEN json_extract_string({0}, {1}) END)",
    "flag_at": "(CASE WHEN json_type({0}, {1}) = 'BOOLEAN' THEN json_extract_string({0}, {1}) = 'true' END)",
    "int_at": "try_cast(bigint_at({0}, {1}) AS INTEGER)",
    "bigint_at": "try_cast(CASE WHEN json_type({0}, {1}) LIKE '%BIGINT' THEN {0} ->> {1} END AS BIGINT)",
    "number_at": "try_cast(CASE WHEN json_type({0}, {1}) SIMILAR TO 'U?BIGINT|DOUBLE' THEN {0} ->> {1} END AS DOUBLE)",
    "stripped": "trim({0}, ' ' || chr(9) || chr(13) || chr(10))",
    "in_utc": "make_timestamp(epoch_us({0}))",
    "two_decimals": "printf('%.2f', CASE WHEN {0} % 0.25 = 0.125 THEN nextafter({0}, 'inf'::DOUBLE) ELSE {0} END)",
}


def list_relation_names() -> set[str]:
    """Return the names of all relations that have a SQL definition."""
    return set(_SQL_FILES)


def build_relation_sql(name: str) -> str:
    """Build a single SQL statement that computes the relation `name` from the input tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend a CTE for every relation that `query` depends on, and expand macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(query)
    clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return _expand_macros(f"WITH {clauses}\n{query}")


def _expand_macros(sql: str) -> str:
    pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)"
    return re.sub(
        pattern,
        lambda match: _expand_macros(
            _SQL_MACROS[match[1]].format(*match[2].split(", "))
        ),
        sql,
    )
