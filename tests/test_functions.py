"""Tests for parsing untrusted text. The malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, format_string

from rillwork.functions import json
from rillwork.functions.delimited import Dialect, parse_lines
from rillwork.functions.text import tokens
from rillwork.functions.times import from_epoch_ms, parse_timestamp
from rillwork.functions.user_defined import register_functions
from tests.support import create_df, collect_sorted_rows, second


def texts(spark, values):
    return create_df(spark, zip(values), "text string")


def test_valid_json_document_requires_a_single_complete_object(spark):
    valid = ["{}", ' {"a": [1]}\n', '{"a": 1, "a": 2}']
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        "{},0]",
        "{}}",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 01}', '{"a": 1,}', None]
    decoded_df = json.decode(
        texts(spark, valid + invalid), "text", {"ok": json.is_valid_document()}
    )
    assert dict(collect_sorted_rows(decoded_df)) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_invalid_json_field_does_not_affect_other_fields(spark):
    expected = {
        "2147483647": (2147483647, "2147483647"),
        "2147483648": (None, "2147483648"),
        "7.5": (None, "7.5"),
        '"7"': (None, "7"),
        r'"é😀"': (None, "é😀"),
        "true": (None, "true"),
        "null": (None, None),
    }
    df = texts(spark, expected).withColumn(
        "line", format_string('{"a": %s, "b": 1}', "text")
    )
    fields = {
        "number": json.integer("a", "int"),
        "word": json.text("a"),
        "b": json.integer("b"),
    }
    decoded = collect_sorted_rows(json.decode(df, "line", fields), "text", *fields)
    assert {text: tuple(rest) for text, *rest in decoded} == {
        text: (*values, 1) for text, values in expected.items()
    }


def test_parses_quoted_fields_with_custom_dialect(spark):
    long_field = "x''" * 50_000
    expected = {
        "1;'a;''b';c": (1, "a;'b", "c"),
        "'2';NIL; c'": (2, None, " c'"),
        f"3;'{long_field}';": (3, "x'" * 50_000, ""),
        "4;'a'b;c": (None,) * 3,
        "5;'a;c": (None,) * 3,
        "6;a;b;": (None,) * 3,
        "7 ;a;b": (None,) * 3,
    }
    dialect = Dialect(separator=";", quote="'", nulls=("NIL",))
    parsed_df = parse_lines(
        texts(spark, expected), "text", "id int, a string, b string", dialect
    )
    assert {
        text: tuple(rest) for text, *rest, _ in collect_sorted_rows(parsed_df)
    } == expected
    with pytest.raises(ValueError, match="single characters"):
        Dialect(quote="<<")


def test_tokens_splits_on_ascii_whitespace_only(spark):
    line = " a\tb\v\fc\r\nd\N{NO-BREAK SPACE}e "
    words = texts(spark, [line]).select(tokens("text")).first()[0]
    assert words == ["a", "b", "c", "d\N{NO-BREAK SPACE}e"]


def test_timestamp_parsing_is_strict(spark):
    valid = {"1970-01-01 00:00:01": second(1), "1970-01-01 00:00:01.500": second(1.5)}
    invalid = [
        "1970-01-01",
        "1970-1-1 00:00:01",
        "1970-01-01T00:00:01",
        "1970-01-01 00:00:01\n",
    ]
    invalid += ["1970-01-01 00:00:60", "1970-02-29 00:00:00", "0000-01-01 00:00:00"]
    parsed_df = texts(spark, [*valid, *invalid]).withColumn(
        "time", parse_timestamp(col("text"))
    )
    assert dict(collect_sorted_rows(parsed_df)) == valid | dict.fromkeys(invalid)


def test_from_epoch_ms_returns_null_when_out_of_range(spark):
    df = create_df(spark, zip([-(2**63), -1000, 2**63 - 1]), "ms bigint")
    assert collect_sorted_rows(df.select(from_epoch_ms("ms"))) == [
        (None,),
        (None,),
        (second(-1),),
    ]


def test_user_defined_functions_in_sql(spark):
    register_functions(spark)
    values_clause = "VALUES (1, 'ab;;ß'), (2, ''), (3, NULL) AS lists(id, text)"
    lateral_join = "JOIN LATERAL split_pieces(text, ';') ON true"
    query_template = (
        f"SELECT id, upper_case(piece) FROM {values_clause} {{}} {lateral_join}"
    )
    matched_rows = [(1, "AB"), (1, "SS")]
    assert (
        collect_sorted_rows(spark.sql(query_template.format("INNER"))) == matched_rows
    )
    assert collect_sorted_rows(spark.sql(query_template.format("LEFT"))) == [
        *matched_rows,
        (2, None),
        (3, None),
    ]
    assert (
        spark.sql(f"SELECT pooled_mean(nullif(id, 3), 1) FROM {values_clause}").first()[
            0
        ]
        == 1.5
    )


def test_json_source_text_preserves_number_formatting(spark):
    numbers = ["170.0", "1.10", "1e2", "-0", "7", "1" * 50]
    # The preceding fields contain digits, escaped quotes, the same key and a very long string.
    preceding_fields = (
        '"x": "1 \\" 2.0", "y": [{"h": 3.0}], "z": "' + "a\\n" * 50_000 + '"'
    )
    expected = {
        **{number: number for number in numbers},
        '"1.50"': "1.50",
        "null": None,
    }
    records = [f'{{{preceding_fields}, "a": {{"h" : {value}}}}}' for value in expected]
    decoded_df = json.decode(
        texts(spark, records), "text", {"h": json.source_text("a.h", "text")}
    )
    assert dict(collect_sorted_rows(decoded_df)) == dict(
        zip(records, expected.values())
    )
