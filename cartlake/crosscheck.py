"""DuckDB reference queries for independently validating job results.

Each query is stored in a `sql/` folder next to its job and runs against views of a snapshot's tables. Queries
can use the tables defined in `parsed_tables.sql`, `{macro argument}` to expand one of the macros below, and
`{result name}` to inline another query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_MACROS = {
    "text": """CASE WHEN $ NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
        '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN $ END""",
    "strip": r"regexp_replace($, '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')",
    "number": r"""CASE WHEN regexp_full_match($, '(?i)[+-]?inf(inity)?')
        OR regexp_full_match($, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
        AND isfinite(TRY_CAST($ AS DOUBLE)) THEN TRY_CAST($ AS DOUBLE) END""",
    "time": r"""CASE WHEN regexp_full_match($, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d)?')
        AND $ >= '0001' THEN TRY_CAST($ AS TIMESTAMP) END""",
    "month": "date_trunc('month', $)::DATE",
    "age": "floor(date_diff('second', $, TIMESTAMP '2025-01-01') / (365 * 86400))::BIGINT",
    "age_group": """CASE WHEN $ < 1 THEN NULL WHEN $ <= 25 THEN '18-25' WHEN $ <= 35 THEN '26-35'
        WHEN $ <= 50 THEN '36-50' WHEN $ <= 65 THEN '51-65' WHEN $ <= 100 THEN '65+' END""",
    "price_category": """CASE WHEN $ > 500 THEN 'Luxury' WHEN $ > 150 THEN 'Premium' WHEN $ > 50 THEN 'Mid-range'
        WHEN $ > 0 THEN 'Budget' END""",
    "decimal": "TRY_CAST($ AS DECIMAL(30, 6))",
    "finite_sum": "coalesce(sum({decimal $}), 0)::DOUBLE",
    "sum": "nullif({finite_sum $} + coalesce(sum(CASE WHEN isinf($) THEN $ END), 0), 'NaN'::DOUBLE)",
    "cents": "CASE WHEN isinf($) THEN $ ELSE round_even(($) * 100, 0) / 100 END",
}

_INNERMOST_MACRO_PATTERN = re.compile(r"\{(\w+) ([^{}]+)\}")


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _expand_macro(use: re.Match) -> str:
    macro, argument = use.groups()
    return f"({_read_sql_file(argument) if macro == 'result' else _SQL_MACROS[macro].replace('$', argument)})"


def expand_macros(query: str) -> str:
    """Prepend the parsed table definitions and expand all macros to produce a self-contained statement."""
    sql = f"{_read_sql_file('parsed_tables')}\nSELECT * FROM (\n{query}\n)"
    while _INNERMOST_MACRO_PATTERN.search(sql):
        sql = _INNERMOST_MACRO_PATTERN.sub(_expand_macro, sql)
    return sql


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql` and expand it into an executable statement."""
    return expand_macros(_read_sql_file(name))
