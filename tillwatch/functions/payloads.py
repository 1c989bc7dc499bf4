"""Strict parsing of JSON lines and Kafka payloads with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schema import EVENT_FIELDS

_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NUMERIC_MEMBER = r'"\s*+:\s*+[-\d]'


def parse_event_sql(column: str, fields: Sequence[str] = EVENT_FIELDS) -> str:
    """Return the Spark SQL expression behind :func:`parse_event`, for use in views."""
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    projection = ", ".join(f"parsed.objects[0].{name} AS {name}" for name in fields)
    # from_json stops after the first value and would accept '{...} junk' or concatenated objects.
    # To reject these, wrap the payload in an array and require a sentinel as the second element.
    # The sentinel is the payload's own hash, so the payload cannot forge it.
    payload = f"try_validate_utf8(string(`{column}`))"
    sentinel = f"string(xxhash64(`{column}`))"
    # Quote numeric field values so that from_json does not reformat them as Java doubles.
    number_pattern = rf'("(?:{"|".join(fields)})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
    quoted_payload = f"""regexp_replace({payload}, r'{number_pattern}', '$1"$2"')"""
    # Most payloads have no numeric values, so guard the replacement with a much cheaper regex.
    payload = f"if(string(`{column}`) RLIKE r'{_NUMERIC_MEMBER}', {quoted_payload}, {payload})"
    return f"""explode(transform(
        array(from_json(
            concat('{{"objects":[', {payload}, ',{{"seal":"', {sentinel}, '"}}]}}'),
            'objects array<struct<{fields_ddl}, seal: string>>, broken string',
            map('columnNameOfCorruptRecord', 'broken',
                'allowSingleQuotes', 'false',
                'allowNonNumericNumbers', 'false'))),
        parsed -> CASE
            WHEN parsed.broken IS NULL AND get(parsed.objects, 1).seal = {sentinel}
                AND parsed.objects[0] IS NOT NULL
            THEN struct({projection})
        END))"""


def parse_event(column: str, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    """Parse top-level ``fields`` into a struct of strings, or null if not a single JSON object.

    ``column`` may be string or binary and must be valid UTF-8. Missing fields and JSON nulls
    become null, strings are decoded, and other values are returned as JSON text. The expression
    is a single-row generator, so each payload is parsed once regardless of downstream filters.
    """
    return F.expr(parse_event_sql(column, fields))
