"""Lossless Spark SQL fallback for JSON that Spark's variant parser rejects or would alter.

The variant parser fails on very long strings and numbers and on deep nesting, and it rounds numbers
with an exponent or more than 38 digits to doubles. Only such input is reparsed here, with the parser
limits disabled. Anything a variant cannot represent is preserved as its source text, wrapped in a
single-key object called a *verbatim* value. The marker key is randomly generated per process, so input
data cannot collide with it. Verbatim values are never persisted.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    expr,
    format_string,
    from_json,
    lit,
    regexp_replace,
    replace,
    try_variant_get,
    when,
)

from rowtide.functions.columns import ColumnOrName, as_column

MARKER_KEY = f"verbatim_{uuid4().hex}"

_MAX_DEPTH = 999
_MAX_DIGITS = 38
# Numbers are written in decimal notation unless that requires more padding zeros than this.
_MAX_ZEROS = 100

_STRICT_UNLIMITED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_WRAPPED_VALUE_PATTERN = rf'\{{"{MARKER_KEY}":"([^"]*+)"\}}'


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _from_json_sql(text: str, schema: str) -> str:
    options = ", ".join(
        f"'{key}', '{value}'" for key, value in _STRICT_UNLIMITED_JSON_OPTIONS.items()
    )
    return f"from_json({text}, '{schema}', map({options}))"


# The JSON reader skips unknown fields without recursion, so it validates them at any depth. The input is exactly
# one value if it is valid both as a field value and as array contents. Strings are validated and emptied first.
_NEXT_STRING_PATTERN = rf'\G([^"]*+){_JSON_STRING_PATTERN}'
_VALIDATION_TEMPLATE = '{"a":%1$s,"b":[%1$s],"whole":true}'

# Split the text where it exceeds the maximum nesting depth and wrap the deeper content as verbatim values.
_WRAP_DEEP_VALUES_SQL = _let_sql(
    "tokens",
    rf"""regexp_extract_all(text, r'(?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN})++|.', 0)""",
    rf"""aggregate(
        tokens,
        named_struct('done', 0, 'depth', 0, 'cuts', array(0)),
        (scan, token) -> named_struct(
            'done', scan.done + 1,
            'depth', scan.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
            'cuts', CASE
                WHEN scan.depth = {_MAX_DEPTH} AND token IN ('[', '{{') THEN scan.cuts || array(scan.done)
                WHEN scan.depth = {_MAX_DEPTH + 1} AND token IN (']', '}}') THEN scan.cuts || array(scan.done + 1)
                ELSE scan.cuts END),
        scan -> array_join(transform(
            transform(scan.cuts, (cut, n) ->
                array_join(slice(tokens, cut + 1, coalesce(get(scan.cuts, n + 1), scan.done) - cut), '')),
            (part, n) -> if(n % 2 = 0, part, '{{"{MARKER_KEY}":"'
                || replace(replace(translate(part, '\t\n\r', ''), '"', '{MARKER_KEY}_quote'), '\\', '{MARKER_KEY}_backslash')
                || '"}}')), ''))""",
)

_WRAP_NUMBERS_SQL = rf"""regexp_replace(
    {_WRAP_DEEP_VALUES_SQL},
    r'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN}|-?[0-9.]{{1,{_MAX_DIGITS}}}+(?![0-9.eE]))*+)([0-9.eE+-]++)',
    '$1{{"{MARKER_KEY}":"$2"}}')"""

_PARSE_VALID_JSON_SQL = f"""coalesce(
    get({_from_json_sql(f"'[' || {_WRAP_NUMBERS_SQL} || ']'", "array<variant>")}, 0),
    raise_error('a JSON text of ' || octet_length(text) || ' bytes is valid, but no variant can hold it'))"""

# Decompose a number into its significant digits and base-10 exponent, then format it canonically.
_NORMALIZE_NUMBER_SQL = _let_sql(
    "n",
    r"""named_struct(
        'sign', if(startswith(part, '-'), '-', ''),
        'digits', trim(BOTH '0' FROM regexp_replace(part, '[eE].*|[-.]', '')),
        'power', try_cast(regexp_extract(part || 'e0', '[eE]([-+0-9]+)', 1) AS DECIMAL(30))
            - length(regexp_extract(part, '[.]([0-9]+)', 1))
            + length(regexp_extract(reverse(regexp_replace(part, '[eE].*|[-.]', '')), '^0*', 0)))""",
    f"""CASE
        WHEN n.digits = '' THEN '0'
        WHEN n.power BETWEEN 0 AND {_MAX_ZEROS} THEN n.sign || n.digits || repeat('0', int(n.power))
        WHEN -n.power BETWEEN 1 AND length(n.digits) - 1
            THEN n.sign || left(n.digits, int(length(n.digits) + n.power)) || '.' || right(n.digits, int(-n.power))
        WHEN -n.power BETWEEN 1 AND length(n.digits) + {_MAX_ZEROS}
            THEN n.sign || '0.' || lpad(n.digits, int(-n.power), '0')
        ELSE coalesce(n.sign || n.digits || 'e' || n.power, part) END""",
)

# Compact JSON contains no newlines, so a newline is a safe delimiter for verbatim values.
_UNWRAP_NORMALIZED_SQL = rf"""if(NOT contains(text, '{MARKER_KEY}'), text, array_join(transform(
    split(regexp_replace(text, r'{_WRAPPED_VALUE_PATTERN}', '\n$1\n'), '\n'),
    (part, at) -> if(at % 2 = 1 AND part RLIKE '^[-0-9]', {_NORMALIZE_NUMBER_SQL}, part)), ''))"""


def _apply_sql(sql: str, text: ColumnOrName) -> Column:
    """Apply ``sql`` as a lambda to ``text``. Avoid on hot paths: the lambda and its argument run without codegen."""
    return call_function("transform", array(text), expr(f"text -> {sql}"))[0]


def is_json(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one JSON value of any size or depth, otherwise null."""
    validation_json = format_string(
        _VALIDATION_TEMPLATE, regexp_replace(text, _NEXT_STRING_PATTERN, '$1""')
    )
    return when(
        as_column(text).isNotNull(),
        from_json(validation_json, "whole boolean", _STRICT_UNLIMITED_JSON_OPTIONS)[
            "whole"
        ],
    )


def may_have_inexact_number(text: ColumnOrName) -> Column:
    """Cheaply check JSON text for numbers that a variant would round. May return false positives."""
    return as_column(text).rlike(
        rf"[:,\[]\s*+-?(?:[0-9.]++[eE]|[0-9.]{{{_MAX_DIGITS + 1}}})"
    )


def parse(text: ColumnOrName) -> Column:
    """Parse JSON text into a variant, using verbatim values where needed. Return null if it is malformed.

    Variants are limited to 128 MiB and keys to 50,000 characters. Exceeding either limit fails the query
    instead of treating the text as malformed.
    """
    return when(is_json(text), _apply_sql(_PARSE_VALID_JSON_SQL, text))


def source_text(value: Column) -> Column:
    """Return the source text of a verbatim value, or null for any other value."""
    return try_variant_get(value, f"$.{MARKER_KEY}", "string")


def unwrap(wrapped_json: Column, plain_numbers: bool = False) -> Column:
    """Replace verbatim values in JSON with their source text, normalizing numbers if ``plain_numbers`` is set."""
    text = (
        _apply_sql(_UNWRAP_NORMALIZED_SQL, wrapped_json)
        if plain_numbers
        else regexp_replace(wrapped_json, _WRAPPED_VALUE_PATTERN, "$1")
    )
    return replace(
        replace(text, lit(f"{MARKER_KEY}_quote"), lit('"')),
        lit(f"{MARKER_KEY}_backslash"),
        lit("\\"),
    )
