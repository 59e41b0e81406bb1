"""Permissive parsers for feed values: malformed input becomes null instead of failing the job."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    transform,
    translate,
    trim,
    try_to_timestamp,
    when,
)

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_PLAIN_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The first pattern detects a possible unquoted number; the second captures the next one and the text before it.
_NUMBER_MEMBER = r'"\s*+:\s*+[-\d]'
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])'

_END_SENTINEL = uuid4().hex


def parse_json_object(document: Column, *fields: str) -> Column:
    """Parse JSON into a struct of the named string ``fields``, or a map of all fields if none are given.

    Returns null unless ``document`` is exactly one JSON object. ``from_json`` ignores content after the first
    object, so the document is wrapped in an array with a random sentinel and accepted only if the sentinel is
    parsed as the next element. Numbers are quoted first, since the parser would convert them through a double.
    """
    schema = (
        f"struct<{','.join(f'{name}:string' for name in fields)}>"
        if fields
        else "map<string,string>"
    )
    sentinel_key = fields[0] if fields else "end"
    quoted = when(
        document.rlike(_NUMBER_MEMBER), regexp_replace(document, _NEXT_NUMBER, '$1"$2"')
    )
    json_array = concat(
        lit("["),
        quoted.otherwise(document),
        lit(f',{{"{sentinel_key}":"{_END_SENTINEL}"}}]'),
    )

    def unwrap(parsed: Column) -> Column:
        return when(get(parsed, 1)[sentinel_key] == _END_SENTINEL, get(parsed, 0))

    # transform binds the parsed array to a lambda variable, so it is parsed once despite being referenced twice.
    return get(
        transform(
            array(from_json(json_array, f"array<{schema}>", _STRICT_JSON_OPTIONS)),
            unwrap,
        ),
        0,
    )


def text(value: Column) -> Column:
    """Return ``value`` unchanged, or null if it is empty or all spaces."""
    return when(trim(value) != "", value)


def instant(value: Column) -> Column:
    """Parse an ISO 8601 string with seconds and a UTC offset into a timestamp, truncated to microseconds.

    A plain cast would also accept dates and naive timestamps, and interpret them in the session time zone.
    """
    return when(value.rlike(_ISO_INSTANT), try_to_timestamp(value))


def amount(value: Column) -> Column:
    """Parse a decimal string, ignoring spaces, commas and dollar signs, and round half up to cents.

    Scientific notation yields null.
    """
    cleaned = translate(value, " ,$", "")
    return when(cleaned.rlike(_PLAIN_DECIMAL), cleaned.try_cast(MONEY))


def sum_money(value: Column | str) -> Column:
    """Return the exact sum of an amount column; null if all values are null."""
    return F.sum(value).cast(MONEY_TOTAL)


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be safely negated or stored."""
    return coalesce(condition, lit(False))


def is_true(value: Column) -> Column:
    """Return whether a string flag equals ``true``, ignoring case."""
    return holds(lower(value) == "true")


def yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, otherwise ``N``."""
    return when(condition, "Y").otherwise("N")
