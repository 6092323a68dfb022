"""Convert JSON record values to typed fields.

Records are parsed as `map<string, string>`, which cannot distinguish `12` from `"12"` or `[1]`
from `"[1]"`. To preserve types, documents are tagged before parsing: strings and keys get a `|`
prefix and numbers get a `|` suffix. A value's first character then identifies its type, and
numbers retain their original digits. Spark's variant type is not an option: in 4.1 it decodes
strings with the JVM's default charset, which corrupts accented characters unless that is UTF-8.

These functions build SQL strings instead of `Column` trees. A record has dozens of fields with a
dozen operations each, and passing Spark one expression per field greatly reduces planning time.
"""

from wardledger.model import Field

# Tagging must not repair invalid JSON: unclosed strings match to the end; numeric keys never match.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.?)*+)(?:"|\z)'
_NUMBER_PATTERN = r"(-?(?<!\d)(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"

# Validate by regex first: Spark's casts also accept "NaN", "1d" or "0x10", and are slow to fail.
_DECIMAL_PATTERN = r"\A *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"


def marked(document: str) -> str:
    """Tag the keys, strings and numbers in a JSON document. Invalid JSON remains invalid."""
    return f"""regexp_replace({document}, r'(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}', '"$2|$1"')"""


def json_type(value: str) -> str:
    """Return the JSON type name of a tagged value."""
    return f"""
        decode(substring({value}, 1, 1),
            NULL, 'null', '|', 'string', '[', 'array', '{{', 'object',
            't', 'boolean', 'f', 'boolean', 'number')"""


def _is_nested(value: str) -> str:
    return f"(startswith({value}, '[') OR startswith({value}, '{{'))"


def scalar_text(value: str) -> str:
    """Strip the type tag from a key or scalar value. Return null for arrays and objects."""
    return f"""
        CASE
            WHEN startswith({value}, '|') THEN substring({value}, 2)
            WHEN NOT {_is_nested(value)} THEN trim(TRAILING '|' FROM {value})
        END"""


def cast_to_field_type(text: str, field: Field) -> str:
    """Cast a scalar to the field's type, truncating overlong strings. Failed casts return null."""
    if field.is_text:
        return f"substring({text}, 1, {field.max_length})" if field.max_length else text
    if field.data_type == "double":
        number = _cast_if_matches(text, _DECIMAL_PATTERN, "double")
        # Convert overflow to null: only infinity becomes NaN when multiplied by zero.
        return f"nanvl({number} + {number} * 0, NULL)"
    is_null_or_integer = f"{text} IS NULL OR {text} RLIKE r'{_INTEGER_PATTERN}'"
    return f"try_cast(if({is_null_or_integer}, {text}, {_expand_scientific_notation(text)}) AS {field.data_type})"


def _expand_scientific_notation(text: str) -> str:
    """Expand an integral value to plain digits: `19900e-1` becomes 1990 and `0E-8` becomes 0."""
    sign, integer_part, fractional_part, exponent = (
        f"regexp_extract({text}, r'{_DECIMAL_PATTERN}', {group})"
        for group in range(1, 5)
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fractional_part})"
    shift = f"bigint(try_cast(if({exponent} = '', '0', {exponent}) AS int))"
    trailing_zeros = f"{shift} + length({integer_part}) - length({digits})"
    # More than 19 trailing zeros would overflow every integer type.
    return f"""
        CASE
            WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
            WHEN {digits} = '' THEN '0'
            WHEN {trailing_zeros} BETWEEN 0 AND 19 THEN {sign} || {digits} || repeat('0', int({trailing_zeros}))
        END"""


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"try_cast(if({text} RLIKE r'{pattern}', {text}, NULL) AS {data_type})"


def is_bad_number(text: str, cast_value: str) -> str:
    """Check whether a non-blank scalar failed to cast to a numeric type."""
    return f"({cast_value} IS NULL AND trim({text}) != '')"


def conversion_issue(value: str, text: str, cast_value: str, field: Field) -> str:
    """Return the reason code for a non-scalar, invalid or truncated value, otherwise null."""
    if field.is_text:
        when_clause = f"length(rtrim({text})) > length({cast_value}) THEN 'too_long'"
    else:
        when_clause = f"{is_bad_number(text, cast_value)} THEN 'bad_number'"
    return f"CASE WHEN {_is_nested(value)} THEN 'not_scalar' WHEN {when_clause} END"
