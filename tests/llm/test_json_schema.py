"""Tests for JSON Schema ``$ref``, combinators and edge cases, using examples and a reference validator."""

import json
import operator
import random
import re

import pytest
from pyspark.sql import functions as F

from corpusmill.llm.json_schema import violations
from tests.support import make_df, tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    type(None): "null",
}
# Maps each bound keyword to the type it applies to and its comparison operator.
BOUND_KEYWORDS = {
    "minimum": (int, operator.ge),
    "maximum": (int, operator.le),
    "exclusiveMinimum": (int, operator.gt),
    "exclusiveMaximum": (int, operator.lt),
    "minLength": (str, operator.ge),
    "maxLength": (str, operator.le),
    "minItems": (list, operator.ge),
    "maxItems": (list, operator.le),
    "minProperties": (dict, operator.ge),
    "maxProperties": (dict, operator.le),
}


def collect_violations(spark, cases: list[tuple]) -> list[list[str]]:
    rows = [
        (n, json.dumps(case[0]), json.dumps(case[1])) for n, case in enumerate(cases)
    ]
    cases_df = make_df(spark, rows, "n int, value string, rules string").repartition(2)
    result_df = cases_df.select(
        "n", violations(F.parse_json("value"), F.parse_json("rules")).alias("all")
    )
    return [errors for _, errors in tuples(result_df)]


def is_valid(value, schema, root) -> bool:
    if isinstance(schema, bool):
        return schema

    def matches(subschema, instance=value) -> bool:
        return is_valid(instance, subschema, root)

    def get_property_schemas(name: str) -> list:
        patterns = schema.get("patternProperties", {})
        subschemas = [
            patterns[pattern] for pattern in patterns if re.search(pattern, name)
        ]
        subschemas += [
            subschema
            for key, subschema in schema.get("properties", {}).items()
            if key == name
        ]
        return subschemas or [schema.get("additionalProperties", True)]

    value_type, children = type(value), []
    if value_type is dict:
        children = [
            (subschema, value[name])
            for name in value
            for subschema in get_property_schemas(name)
        ]
    if value_type is list:
        children = zip(
            schema.get("prefixItems", []) + [schema.get("items", True)] * len(value),
            value,
        )
    checks = {
        "type": lambda rule: JSON_TYPE_NAMES[value_type] == rule,
        "enum": lambda rule: value in rule,
        "pattern": lambda rule: value_type is not str or re.search(rule, value),
        "required": lambda rule: value_type is not dict or set(rule) <= set(value),
        "contains": lambda rule: value_type is not list
        or any(matches(rule, item) for item in value),
        "uniqueItems": lambda _: value_type is not list
        or all(value.count(item) == 1 for item in value),
        "$ref": lambda _: matches(root["$defs"]["shared"]),
        "allOf": lambda rule: all(map(matches, rule)),
        "anyOf": lambda rule: any(map(matches, rule)),
        "oneOf": lambda rule: sum(map(matches, rule)) == 1,
        "not": lambda rule: not matches(rule),
        "if": lambda rule: matches(
            schema.get("then" if matches(rule) else "else", True)
        ),
    }
    for keyword, (applies_to, compare) in BOUND_KEYWORDS.items():
        if value_type is applies_to and keyword in schema:
            if not compare(value if value_type is int else len(value), schema[keyword]):
                return False
    checks_pass = all(
        checks[keyword](rule) for keyword, rule in schema.items() if keyword in checks
    )
    return checks_pass and all(matches(*child) for child in children)


def random_value(rng: random.Random, depth: int):
    if depth == 0 or rng.random() < 0.3:
        return rng.choice([None, 0, 1, 2, 3, "", "a", "ab", "ba"])
    members = {name: random_value(rng, depth - 1) for name in rng.choices("abc", k=3)}
    return rng.choice([members, list(members.values())])


def random_schema(rng: random.Random, depth: int, may_refer: bool = True):
    def make_subschema():
        return rng.random() < 0.9 and random_schema(rng, depth - 1, may_refer)

    leaf_factories = [
        lambda: {"type": rng.choice(list(JSON_TYPE_NAMES.values()))},
        lambda: {"enum": [random_value(rng, 0) for _ in range(4)]},
        lambda: {"pattern": rng.choice(["^a", "a$", "b"]), "uniqueItems": True},
        lambda: {"required": rng.sample("abc", 1)},
        lambda: {
            keyword: rng.randrange(4) for keyword in rng.sample(list(BOUND_KEYWORDS), 3)
        },
        lambda: {"$ref": "#/$defs/shared"} if may_refer else {},
    ]
    nested_factories = [
        lambda: {
            rng.choice(["allOf", "anyOf", "oneOf"]): [
                make_subschema(),
                make_subschema(),
            ]
        },
        lambda: {
            rng.choice(
                ["not", "contains", "items", "additionalProperties"]
            ): make_subschema()
        },
        lambda: {
            "if": make_subschema(),
            rng.choice(["then", "else"]): make_subschema(),
        },
        lambda: {"prefixItems": [make_subschema()], "items": make_subschema()},
        lambda: {
            "properties": {"a": make_subschema()},
            "patternProperties": {"[ab]": make_subschema()},
        },
    ]
    factories = rng.sample(leaf_factories + nested_factories * 2 * bool(depth), 2)
    return {
        keyword: rule for factory in factories for keyword, rule in factory().items()
    }


def test_matches_reference_validator_on_random_schemas(spark):
    rng, cases = random.Random(3), []
    for _ in range(3_000):
        shared_defs = {"$defs": {"shared": random_schema(rng, 1, may_refer=False)}}
        cases.append((random_value(rng, 3), random_schema(rng, 3) | shared_defs))
    expected = [is_valid(value, schema, schema) for value, schema in cases]
    assert 600 < sum(expected) < 2_400
    assert [not errors for errors in collect_violations(spark, cases)] == expected


def test_reports_path_and_keyword_of_each_violation(spark):
    nullable_schema = {"anyOf": [{"type": "string", "minLength": 2}, {"type": "null"}]}
    recursive_schema = {"properties": {"next": {"$ref": "#"}, "n": {"type": "integer"}}}
    linked_list = {"n": "last"}
    for _ in range(200):
        linked_list = {"n": 1, "next": linked_list}
    escaped_ref_schema = {
        "$ref": "#/$defs/a~1b%20c+/1",
        "$defs": {"a/b c+": [True, {"type": "string"}]},
    }
    cases = [
        (
            ["ab", None, "a", 1],
            {"items": nullable_schema},
            ["$[2]: anyOf", "$[3]: anyOf"],
        ),
        ([None] * 5_000 + [1], {"items": nullable_schema}, ["$[5000]: anyOf"]),
        (3, {"oneOf": [{"minimum": 1}, {"maximum": 5}]}, ["$: oneOf"]),
        (
            3,
            {"allOf": [{"minimum": 4}, {"minimum": 5}, {"not": {}}]},
            ["$: minimum", "$: not"],
        ),
        (linked_list, recursive_schema, ["$" + ".next" * 200 + ".n: type"]),
        (1, escaped_ref_schema, ["$: type"]),
        (1, {"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "string"}, ["$: type"]),
        (1, {"$ref": "#/$defs/missing"}, ["$: $ref"]),
        (1, {"$ref": "other.json"}, ["$: $ref"]),
        (1, {"$ref": None}, ["$: $ref"]),
        ({"$ref": 1}, {"properties": {"$ref": {"type": "integer"}}}, []),
        (
            [0.3, 0.35, "x", 1e30],
            {"prefixItems": [{"multipleOf": 0.1}] * 3},
            ["$[1]: multipleOf"],
        ),
        (1, {"multipleOf": 0}, []),
        (1, {"minimum": 1, "exclusiveMinimum": True}, ["$: exclusiveMinimum"]),
        (0, {"maximum": 0, "exclusiveMaximum": False}, []),
        (["x\n12", "12", 5], {"items": {"pattern": "^[0-9]+"}}, ["$[0]: pattern"]),
        ("a", {"pattern": "["}, ["$: pattern"]),
        (
            [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}],
            {"uniqueItems": True},
            ["$: uniqueItems"],
        ),
        ([1, 1], {"uniqueItems": False}, []),
        ([], {"contains": {}}, ["$: contains"]),
        (1, {"anyOf": 7, "allOf": "x", "required": 3, "enum": None}, []),
    ]
    assert collect_violations(spark, cases) == [expected for *_, expected in cases]
