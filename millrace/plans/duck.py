"""Text builders for the DuckDB reference SQL of the jobs (used by the test suite).

They spell the same decoding rules as ``millrace.functions`` in DuckDB's dialect, so that
every job's reference query reads the raw tables just as the job does.
"""

from __future__ import annotations

NUMBER_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"
INTEGER_JSON = "('BIGINT', 'UBIGINT')"
ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
DECIMAL_RE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
INTEGER_RE = r"[+-]?[0-9]+"


def is_object(t: str) -> str:
    return f"(({object_or_null(t)}) IS NOT NULL)"


def object_or_null(t: str) -> str:
    """The text when it is one JSON object, else NULL (so field lookups never raise)."""
    return f"CASE WHEN json_valid({t}) THEN CASE WHEN json_type({t}) = 'OBJECT' THEN {t} END END"


def _j(t: str) -> str:
    return f"({object_or_null(t)})"


def j_string(t: str, field: str) -> str:
    j = _j(t)
    return f"CASE WHEN json_type({j}, '$.{field}') = 'VARCHAR' THEN {j} ->> '$.{field}' END"


def j_bigint(t: str, field: str) -> str:
    j = _j(t)
    return f"CASE WHEN json_type({j}, '$.{field}') IN {INTEGER_JSON} THEN TRY_CAST({j} ->> '$.{field}' AS BIGINT) END"


def j_int(t: str, field: str) -> str:
    j = _j(t)
    return f"CASE WHEN json_type({j}, '$.{field}') IN {INTEGER_JSON} THEN TRY_CAST({j} ->> '$.{field}' AS INTEGER) END"


def j_double(t: str, field: str) -> str:
    j = _j(t)
    return f"CASE WHEN json_type({j}, '$.{field}') IN {NUMBER_JSON} THEN TRY_CAST({j} ->> '$.{field}' AS DOUBLE) END"


def j_bigint_array(t: str, field: str) -> str:
    j = _j(t)
    return (
        f"CASE WHEN json_type({j}, '$.{field}') = 'ARRAY' "
        f"THEN TRY_CAST(json_extract({j}, '$.{field}') AS BIGINT[]) END"
    )


def iso_instant(x: str) -> str:
    zoned = f"CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {x} ELSE {x} || 'Z' END"
    return f"CASE WHEN regexp_full_match({x}, '{ISO_RE}') THEN TRY_CAST(replace({zoned}, ' ', 'T') AS TIMESTAMPTZ) END"


def j_instant(t: str, field: str) -> str:
    return iso_instant(j_string(t, field))


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def bucket(ts: str, seconds: int) -> str:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``, as TIMESTAMPTZ."""
    us = seconds * 1_000_000
    return f"timezone('UTC', make_timestamp(CAST(floor(epoch_us({ts}) / {us}) AS BIGINT) * {us}))"


def trunc_int_text(x: str, sqltype: str = "INTEGER") -> str:
    """Integer part of decimal text (already trimmed), NULL when not decimal or too big."""
    sign = f"regexp_extract({x}, '^([+-]?)', 1)"
    digits = f"regexp_extract({x}, '^[+-]?([0-9]*)', 1)"
    return (
        f"CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') THEN "
        f"TRY_CAST({sign} || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS {sqltype}) END"
    )


def strict_int_text(x: str, sqltype: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{INTEGER_RE}') THEN TRY_CAST({x} AS {sqltype}) END"


def tokens(value: str) -> str:
    return f"list_transform(string_split({value}, ','), lambda x: trim(x, ' '))"
