"""Column expressions shared by the operators: JSON decoding, forgiving and strict number
parsing, ISO instants and token splitting. Everything here builds Spark ``Column``
expressions, so it runs inside whole-stage code generation on the executors."""

from millrace.functions.json import decode_json_frame, parse_fields, typed_fields
from millrace.functions.numbers import lenient_int, strict_integer
from millrace.functions.time import iso_instant

__all__ = [
    "decode_json_frame",
    "parse_fields",
    "typed_fields",
    "lenient_int",
    "strict_integer",
    "iso_instant",
]
