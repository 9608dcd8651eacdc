"""Test strict JSON parsing against Python's json module. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, isnotnull, map_entries
from pyspark.sql.types import ArrayType

from tests.support import create_df
from tideledger.functions.json import (
    STRING_MAP_TYPE,
    VARIANT_MAP_TYPE,
    kind_of,
    parse_object,
    string_schema,
)

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "hello world",
    "null",
    "7",
    '"{}"',
    "[]",
    '[{"a":"x"}]',
    '{"a":"x"',
    '{"a":"x"}}',
    '{"a":"x"} trailing',
    '{"a":"x"}{"a":"y"}',
    '{"a":"x"},{"a":"y"}',
    '{"a":"x"}]}',
    '{"a":"x"}],"x":[1',
    '{"a":"x"}]},"x":{"y":[1',
    '{"a":"x"}]}}',
    '{"a":"x",}',
    "{'a':'x'}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1.50',
    '{"a":"line\nbreak"}',
]


def parse_texts(spark, texts, schema, transform=lambda doc: doc):
    raw_df = create_df(spark, "place int, text string", enumerate(texts))
    parsed_df = parse_object(raw_df, col("text"), schema, "doc")
    return [
        row[1]
        for row in sorted(parsed_df.select("place", transform(col("doc"))).collect())
    ]


@pytest.mark.parametrize(
    "schema", [string_schema("a"), STRING_MAP_TYPE, VARIANT_MAP_TYPE]
)
def test_accepts_only_a_single_complete_object(spark, schema):
    valid_objects = ["{}", ' \n{"a":"x"}\t\r\n', '{"a":"x","a":"x"}']
    accepted = parse_texts(
        spark, [*valid_objects, *INVALID_JSON_OBJECTS], schema, isnotnull
    )
    assert accepted == [True] * len(valid_objects) + [False] * len(INVALID_JSON_OBJECTS)


def random_json(rng, depth=0):
    """Generate a JSON object string that may contain duplicate keys and values of any type."""

    def generate_value():
        if depth < 3 and rng.random() < 0.4:
            nested_values = [random_json(rng, depth + 1), "3"]
            return rng.choice(
                [
                    nested_values[0],
                    f"[{','.join(rng.choices(nested_values, k=rng.randrange(3)))}]",
                ]
            )
        return rng.choice(
            ["-0", "1.50", "1e1", "7", "null", "true", '"x"', '"]}"', '"\\""']
        )

    return (
        "{"
        + ",".join(
            f'"{rng.choice(["a", "b", "rows"])}":{generate_value()}'
            for _ in range(rng.randrange(4))
        )
        + "}"
    )


def parse_strict_json(text):
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "schema",
    [
        string_schema("a"),
        STRING_MAP_TYPE,
        VARIANT_MAP_TYPE,
        string_schema("a").add("rows", ArrayType(STRING_MAP_TYPE)),
        string_schema("a").add("rows", ArrayType(VARIANT_MAP_TYPE)),
    ],
    ids=lambda schema: schema.simpleString(),
)
def test_validation_matches_python_parser_for_every_schema(spark, schema):
    rng, texts = random.Random(1), []
    mutations = [
        "",
        "",
        "",
        "]",
        "}",
        ",",
        '"',
        '],"x":[1',
        ']},"x":{"y":[',
        ",{}",
        "]}}",
        " ",
    ]
    for _ in range(4_000):
        text = random_json(rng)
        offset = rng.choice([len(text), rng.randrange(len(text))])
        texts.append(
            text[:offset]
            + rng.choice(mutations)
            + text[offset + (rng.random() < 0.2) :]
        )
    expected = [isinstance(parse_strict_json(text), dict) for text in texts]
    assert 1_000 < sum(expected) < 3_000
    assert parse_texts(spark, texts, schema, isnotnull) == expected


def test_duplicate_keys_keep_last_value_verbatim(spark):
    rng = random.Random(2)
    texts = [random_json(rng) for _ in range(2_000)]
    for text, entries in zip(
        texts, parse_texts(spark, texts, STRING_MAP_TYPE, map_entries), strict=True
    ):
        expected = parse_strict_json(text)
        assert len(entries) == len(expected)
        for key, value in entries:
            is_string_or_null = value is None or isinstance(expected[key], str)
            assert (
                value if is_string_or_null else parse_strict_json(value)
            ) == expected[key]


def test_strings_round_trip_with_and_without_number_masking(spark):
    values = [
        "",
        " x ",
        "{",
        "}",
        'ends in "',
        "\\",
        '":1.50,',
        "1.50}",
        "青\U0001f6f0",
        "x" * 200_000,
    ]
    texts = [
        f'{{"a":{json.dumps(value)}{suffix}}}'
        for suffix in ("", ',"b":1.50')
        for value in values
    ]
    assert [
        doc["a"] for doc in parse_texts(spark, texts, STRING_MAP_TYPE)
    ] == values * 2


@pytest.mark.parametrize(
    "schema", [string_schema("a"), STRING_MAP_TYPE], ids=lambda s: s.typeName()
)
def test_preserves_numeric_literals_verbatim(spark, schema):
    rng = random.Random(0)
    numbers = [
        "0",
        "-0",
        "-7",
        "9" * 30,
        "1.0",
        "1.50",
        "0.00",
        "-0.0",
        "1e5",
        "1E+5",
        "2.5e-3",
        "0.0001",
    ]
    for _ in range(3_000):
        integer_part = rng.randrange(10 ** rng.randrange(12))
        numbers.append(
            f"{integer_part}."
            + "".join(rng.choices("0001234567899", k=rng.randint(1, 12)))
        )
    docs = parse_texts(spark, [f'{{"a": {number} }}' for number in numbers], schema)
    assert [doc["a"] for doc in docs] == numbers


def test_booleans_and_nested_values_are_read_as_json_strings(spark):
    (doc,) = parse_texts(
        spark,
        ['{"a":true,"b":null,"c":[1.50,"x"],"d":{"e":2e1,"f":"1.50"}}'],
        STRING_MAP_TYPE,
    )
    assert doc == {
        "a": "true",
        "b": None,
        "c": '[1.50,"x"]',
        "d": '{"e":2e1,"f":"1.50"}',
    }


def test_type_mismatch_nulls_only_the_affected_value(spark):
    schema = (
        string_schema("name")
        .add("one", STRING_MAP_TYPE)
        .add("many", ArrayType(STRING_MAP_TYPE))
    )
    text = '{"one":"{}","many":[{"v":1.0},3,"{}",[{}],null,{}],"name":"kept"}'
    assert parse_texts(spark, [text], schema) == [
        ("kept", None, [{"v": "1.0"}, None, None, None, None, {}])
    ]


def test_field_names_are_case_sensitive(spark):
    texts = ['{"Name":"x"}', '{"Name":"x","name":"y"}']
    assert parse_texts(spark, texts, string_schema("name")) == [(None,), ("y",)]


def test_kind_of_distinguishes_integers_from_decimals(spark):
    expected_kinds = {
        "null": "null",
        "true": "boolean",
        "4": "integer",
        str(2**63 - 1): "integer",
        str(2**63): "decimal",
        "4.0": "decimal",
        "4e0": "decimal",
        '"4"': "string",
        "[]": "array",
        "{}": "object",
    }
    texts = [f'{{"a":{value}}}' for value in expected_kinds]
    assert parse_texts(
        spark, texts, VARIANT_MAP_TYPE, lambda doc: kind_of(doc["a"])
    ) == list(expected_kinds.values())
