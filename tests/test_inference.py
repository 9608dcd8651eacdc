"""Test JSON schema inference and schema evolution."""

import json

import pytest
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import DataType

from tests.support import create_df, collect_rows
from tideledger.functions.json import VARIANT_MAP_TYPE, parse_object
from tideledger.operators import inference
from tideledger.operators.schemas import column_names, conform, widen


def lines(spark, *records):
    texts = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return create_df(spark, "place int, text string", enumerate(texts))


def members(spark, *records):
    return parse_object(
        lines(spark, *records), col("text"), VARIANT_MAP_TYPE, "members"
    )


def test_infers_schema_from_all_rows(spark):
    raw_df = lines(
        spark,
        {
            "whole": 1,
            "number": 1,
            "mixed": 1,
            "nothing": None,
            "nested": {"a": 1},
            "place": "x",
        },
        {
            "whole": 2,
            "number": 2.5,
            "mixed": "b",
            "flag": True,
            "nested": {"b c": [1.5]},
        },
        "not a JSON object",
    )
    parsed_df = inference.read_json_strings(raw_df, "text", keep=["place"])
    assert dict(parsed_df.dtypes) == {
        "place": "int",
        "payload_place": "string",
        "whole": "bigint",
        "number": "double",
        "mixed": "string",
        "nothing": "string",
        "flag": "boolean",
        "nested": "struct<a:bigint,b c:array<double>>",
    }
    assert collect_rows(parsed_df, "number", "mixed", "nested.a") == {
        (1.0, "1", 1): 1,
        (2.5, "b", None): 1,
    }


def test_first_row_inference_ignores_later_fields_and_wider_types(spark):
    df = members(spark, "cut off {", {"a": 1}, {"a": 2.5, "b": 2}, {"a": "3"})
    types = inference.infer_types(df, "members", first_by=["place"])
    assert types == {"a": DataType.fromDDL("bigint")}
    assert collect_rows(inference.flatten(df, "members", types, keep=[])) == {
        (1,): 1,
        (None,): 3,
    }


def test_mismatched_value_does_not_change_expected_field_type(spark):
    df = members(spark, {"fare": 3}, {"fare": "3"}, {"fare": 2.5})
    types = inference.infer_types(df, "members")
    fare = inference.build_typed_columns(
        col("members"), types, {"fare": inference.NUMBER}
    )["fare"]
    assert collect_rows(df, fare) == {(3.0,): 1, (None,): 1, (2.5,): 1}


def test_nested_fields_are_counted_at_any_depth(spark):
    df = members(
        spark,
        {"a": {"b": {"c": 1}}},
        {"a": {"b": {"c": 2}}},
        {"a": {"b": [{"hidden": 1}]}},
    )
    fields_df = inference.count_nested_fields(df, "members", by=[])
    counts_df = fields_df.groupBy(array_join("path", "."), "kind").sum("count")
    expected = [
        ("a", "object", 3),
        ("a.b", "array", 1),
        ("a.b", "object", 2),
        ("a.b.c", "integer", 2),
    ]
    assert sorted(counts_df.collect()) == expected


@pytest.mark.parametrize(
    ("stored", "incoming", "widened"),
    [
        ("int", "bigint", "bigint"),
        ("double", "bigint", "double"),
        ("bigint", "string", "string"),
        ("boolean", "void", "boolean"),
        ("void", "void", "string"),
        ("array<bigint>", "array<double>", "array<double>"),
        (
            "struct<a:bigint,b:string>",
            "struct<c:boolean,a:double>",
            "struct<a:double,b:string,c:boolean>",
        ),
        ("struct<a:bigint>", "array<bigint>", "string"),
    ],
)
def test_types_widen_and_never_narrow(spark, stored, incoming, widened):
    assert (
        widen(DataType.fromDDL(stored), DataType.fromDDL(incoming)).simpleString()
        == widened
    )


def test_existing_rows_conform_to_widened_schema(spark):
    existing_df = create_df(
        spark,
        "n bigint, s struct<a:bigint>, t struct<a:bigint>",
        [(4, {"a": 1}, {"a": 2})],
    )
    conformed_df = conform(
        existing_df, "added boolean, n string, s struct<b:string,a:double>, t string"
    )
    assert conformed_df.collect() == [(None, "4", (None, 1.0), '{"a":2}')]


def test_column_name_mapping_is_stable_across_batches():
    mapping = column_names(["name", "Name", ""])
    assert (
        mapping["name"] == "name"
        and len({name.lower() for name in mapping.values()}) == 3
    )
    assert column_names(["Name", ""], mapping.values()) == {
        "Name": mapping["Name"],
        "": mapping[""],
    }
