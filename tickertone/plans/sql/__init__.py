"""What the queries return, stated independently in DuckDB's SQL. The tests compare the two.

``NAME.sql`` is one SELECT over the input tables. A line ``-- uses: a, b as c`` lets it read the results of
``a.sql`` and ``b.sql`` as the tables ``a`` and ``c``. The :data:`SHORTHANDS` apply to a plain column.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)

# A shorthand may use those that follow it.
SQL_MACROS = {
    "utc_time": r"""CASE WHEN regexp_full_match(strip($), '\d{4}-\d\d-\d\d'
        || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?')
        THEN try_cast(regexp_extract(strip($), '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
            - coalesce(try_cast(ltrim(regexp_extract(strip($), '[+-]\d\d:\d\d\z'), '+') || ':00' AS INTERVAL),
                INTERVAL 0 HOUR) END""",
    "non_blank": "nullif(strip($), '')",
    "strip": r"regexp_replace($, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+\z', '', 'g')",
    "words": r"regexp_extract_all(lower($), '[\p{L}\p{N}]+')",
    "exact_mean": "(round_even(sum(round($ * 10000)::BIGINT) / (10 * count($)), 0) / 1000 + 0)",
    "label_of": "CASE WHEN $ >= 0.05 THEN 'positive' WHEN $ <= -0.05 THEN 'negative' WHEN $ > -1 THEN 'neutral' END",
}


def has_statement(name: str) -> bool:
    return (_SQL_FILES / f"{name}.sql").is_file()


def _resolve_selects(name: str, table: str | None = None) -> dict[str, str]:
    """The SELECT of ``name`` after those that it builds on, each under its table name."""
    text = (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8")
    selects: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
        for used in line.split(", "):
            selects |= _resolve_selects(*used.split(" as "))
    return selects | {table or name: text}


def statement(name: str) -> str:
    """A self-contained statement that gives the result of the query ``name``."""
    text = ",\n".join(
        f"{table} AS (\n{select})" for table, select in _resolve_selects(name).items()
    )
    for shorthand, body in SQL_MACROS.items():
        text = re.sub(
            rf"\b{shorthand}\(([\w.]+)\)",
            lambda call, body=body: body.replace("$", call[1]),
            text,
        )
    return f"WITH {text}\nSELECT * FROM {name}"
