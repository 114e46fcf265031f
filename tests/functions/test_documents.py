"""Tests for JSON document parsing. The malformed documents are synthetic."""

from coverlake.functions.documents import (
    get_member_value,
    member_types,
    members,
    verbatim_members,
)
from tests.support import evaluate_column_function


def test_members_parses_only_a_single_valid_json_object(spark):
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"a"',
        "1",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid_inputs += [
        '{"a": 1} x',
        '{"a": 1}, {"b": 2}',
        '{"a": 1',
        '{"a": 1}]',
        '{"a": 1,}',
    ]
    expected = dict.fromkeys(invalid_inputs) | {
        "{}": {},
        ' {"a" : "\\u00e9"}\n': {"a": "é"},
    }
    assert evaluate_column_function(spark, members, expected) == expected


def test_get_member_value_returns_first_match_and_preserves_number_format(spark):
    def extract_id(document):
        parsed = verbatim_members(document)
        return get_member_value(parsed["keys"], parsed["values"], "id")

    expected = {
        '{"ID": " a ", "id": "b"}': " a ",
        '{"Id": null, "id": "b"}': None,
        '{"nested": {"id": 1}}': None,
        '{"id": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"id": 123456789012.0}': "123456789012.0",
        '{"note": "x: 1.50", "id": 1.20E+11}': "1.20E+11",
        '{"id": true}': "true",
        '{"id": [1, {"a": "b"}]}': '[1,{"a":"b"}]',
    }
    assert evaluate_column_function(spark, extract_id, expected) == expected


def test_member_types_distinguishes_numeric_strings_from_numbers(spark):
    document = '{"a": "1", "A": 1, "a": 2, "b": null, "c": {"d": 1}, "e": [], "f": false, "": "{"}'
    assert dict(
        evaluate_column_function(spark, member_types, [document])[document]
    ) == {
        "a": "string",
        "A": "number",
        "b": "null",
        "c": "object",
        "e": "array",
        "f": "boolean",
        "": "string",
    }


def test_long_escaped_string_is_parsed_without_truncation(spark):
    document = '{"id": 1.5, "notes": "' + 'ab\\"' * 50_000 + '"}'
    parsed = evaluate_column_function(spark, verbatim_members, [document])[document]
    assert parsed["values"] == ["1.5", 'ab"' * 50_000]
