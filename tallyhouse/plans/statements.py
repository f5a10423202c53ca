"""Independent reference implementations of the plans, in DuckDB SQL over the landing tables.

``sql/<plan>.sql`` holds one statement per plan. It may include CTEs from ``sql/shared`` with a
``-- uses:`` line, and may call the ``MACROS`` below on column names, as in ``$iso(created_date)``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

MACROS = {
    "iso": r"""CASE WHEN {0} NOT LIKE '0000%' AND regexp_full_match(
        {0}, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?'
    ) THEN try_cast({0} AS TIMESTAMP) END""",
    "decimal": r"CASE WHEN regexp_full_match({0}, '-?\d+(\.\d+)?') THEN {0}::DOUBLE END",
    "number": "CASE WHEN NOT isnan({0}) THEN {0} END",
    "trim": r"regexp_replace({0}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')",
    # Divide two non-negative integers and round half to even (banker's rounding) to an integer.
    "half_even": "({0} // {1} + (2 * ({0} % {1}) + {0} // {1} % 2 > {1})::INTEGER)",
}


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(plan_name: str) -> str:
    """Return a plan's SQL with macros expanded and its shared CTEs prepended."""
    ctes: dict[str, str] = {}

    def expand_sql(sql: str) -> str:
        for cte_names in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in cte_names.split(", "):
                if name not in ctes:
                    ctes[name] = expand_sql(
                        (_SQL_DIR / "shared" / f"{name}.sql").read_text()
                    )
        return re.sub(
            r"\$(\w+)\((.*?)\)", lambda m: MACROS[m[1]].format(*m[2].split(", ")), sql
        )

    body = expand_sql((_SQL_DIR / f"{plan_name}.sql").read_text())
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if ctes else body
