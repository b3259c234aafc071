"""The typing rules as DuckDB SQL text, for the reference SQL that tests compare against."""

from __future__ import annotations

_DATE_RE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
_NUMBER_RE = r"[+-]?[0-9]+(\.[0-9]+)?"


def day_first_date_sql(c: str) -> str:
    """Exact D/M/YYYY text and a real date, else NULL."""
    return (f"CASE WHEN regexp_full_match({c}, '{_DATE_RE}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END")


def trimmed_sql(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def plain_price_sql(c: str, sql_type: str = "DOUBLE") -> str:
    """A plain decimal number after trimming white space, else NULL."""
    t = trimmed_sql(c)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER_RE}') THEN CAST({t} AS {sql_type}) END"


def profit_sql(c: str) -> str:
    return f"TRY_CAST({c} AS DECIMAL(18,6))"
