"""Parse the top-level members of JSON documents with an unknown schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    left,
    length,
    lit,
    lower,
    map_keys,
    map_values,
    md5,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps a value's first character to its JSON type. Strings must already be prefixed with 's'.
JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}

STRING_BODY = r'(?:[^"\\]++|\\.)*+'
JSON_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
EXPONENT = r"[eE][+-]?[0-9]++"
FRACTIONAL_NUMBER = rf"{JSON_INTEGER}(?:\.[0-9]++(?:{EXPONENT})?|{EXPONENT})"
UP_TO_FRACTIONAL_NUMBER = (
    rf'(?:"{STRING_BODY}"|[^"0-9-]++|{JSON_INTEGER}(?![.eE0-9]))*+'
)


def members(document: Column) -> Column:
    """Parse a JSON object into a string map in document order. Returns null for any other input.

    Strings are unescaped, JSON null becomes null and other values stay serialized as JSON.
    Duplicate keys are preserved, and a lookup returns the first match.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the
    document is wrapped in an array and followed by a sentinel holding the document's own hash.
    The sentinel is parsed as the second element only if there is no trailing content.
    """
    checksum = md5(document)
    wrapped = concat(lit("["), document, lit(',{"seal":"'), checksum, lit('"}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(parsed),
        lambda pair: (size(pair) == 2) & (get(pair, 1)["seal"] == checksum),
    )
    return get(get(validated, 0), 0)


def verbatim_members(document: Column) -> Column:
    """Return :func:`members` as lowercase ``keys`` and ``values`` with number formatting intact.

    Spark rewrites 123456789012.0 as 1.23456789012E11. The few documents with a fraction or
    exponent are parsed again with those numbers quoted.
    """
    quoted = regexp_replace(
        document, rf"\G({UP_TO_FRACTIONAL_NUMBER})({FRACTIONAL_NUMBER})", '$1"$2"'
    )

    def restore_format(value: Column, raw_value: Column) -> Column:
        return when(value.startswith("{") | value.startswith("["), value).otherwise(
            raw_value
        )

    def split_keys_and_values(parsed: Column) -> Column:
        values = map_values(parsed)
        verbatim_values = zip_with(values, map_values(members(quoted)), restore_format)
        has_fraction = document.rlike(rf":\s*+{FRACTIONAL_NUMBER}")
        return struct(
            transform(map_keys(parsed), _ascii_lower).alias("keys"),
            when(has_fraction, verbatim_values).otherwise(values).alias("values"),
        )

    return get(transform(array(members(document)), split_keys_and_values), 0)


def get_member_value(keys: Column, values: Column, name: str) -> Column:
    """Return the value of the first key equal to ``name``, or null if there is no match."""
    return get(values, array_position(keys, name).cast("int") - 1)


def member_types(document: Column) -> Column:
    """Return a (json_key, json_type) array for the distinct top-level keys; null for non-objects.

    Every string is prefixed with 's' before parsing, so a value's first character distinguishes
    "12" from 12.
    """
    tagged = regexp_replace(document, f'"({STRING_BODY})"', '"s$1"')

    def infer_types(parsed: Column) -> Column:
        return transform(
            array_distinct(map_keys(parsed)),
            lambda key: struct(
                substr(key, lit(2)).alias("json_key"),
                _get_json_type(parsed[key]).alias("json_type"),
            ),
        )

    return get(transform(array(members(tagged)), infer_types), 0)


def _get_json_type(tagged_value: Column) -> Column:
    types = create_map(
        *[lit(text) for entry in JSON_TYPE_BY_PREFIX.items() for text in entry]
    )
    prefix = coalesce(left(tagged_value, lit(1)), lit("n"))
    return coalesce(types[prefix], lit("number"))


def _ascii_lower(key: Column) -> Column:
    """Lowercase ASCII keys only, since a lowercased non-ASCII key could match an ASCII name."""
    return when(octet_length(key) == length(key), lower(key)).otherwise(key)
