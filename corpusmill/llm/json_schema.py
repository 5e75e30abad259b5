"""Row-level JSON access and JSON Schema validation using only built-in Spark functions.

Column expressions cannot recurse, so validation takes two passes. The top-down pass is a
breadth-first traversal in which each node pairs part of the value with a subschema that applies to
it. A node produces findings and the nodes of the next level. Each branch of a keyword such as
``anyOf`` gets its own ``scope``, which the findings below it inherit. The bottom-up pass evaluates
each branching keyword by checking which of its scopes still have findings.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import once

# Maps prefixes of Spark's variant type names to JSON types. Any other prefix is a number.
_JSON_TYPES_BY_PREFIX = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}
_BRANCHING_KEYWORDS = ("anyOf", "contains", "if", "not", "oneOf")
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_DECIMAL = "decimal(38, 18)"
# A token is a string, a number or the text between them. The marker is notation only doubles use.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-+.0-9E]*+|[^-0-9"]++'
_DOUBLE_MARKER_PATTERN = r"\.(?:0\b|[0-9]++E)"
# Nested loops exit early for shallow values but allow 32,768 levels. JSON parses to depth 1,000.
_N_LOOPS, _LOOP_LENGTH = 5, 8


def get_json_field(value: Column, name: str, data_type: str = "variant") -> Column:
    """Return a JSON object's field as ``data_type``, or null if it is missing or cannot be cast."""
    return F.try_variant_get(value, f"$.{name}", data_type)


def json_type(value: Column) -> Column:
    """Return the JSON Schema type name of a value. Integers are reported as ``number``."""
    type_map = F.create_map(
        *(F.lit(text) for pair in _JSON_TYPES_BY_PREFIX.items() for text in pair)
    )
    type_name = F.try_element_at(type_map, F.left(F.schema_of_variant(value), F.lit(2)))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def canonical_json(value: Column) -> Column:
    """Serialize a variant or struct to JSON, normalizing ``1e2``, ``100.0`` and ``100`` alike.

    A number keeps its exponent if it has over 20 digits before the decimal point or 18 after it.
    """

    def normalize_token(token: Column) -> Column:
        as_decimal = token.try_cast(_DECIMAL)
        is_lossless = as_decimal.cast("double") == token.try_cast("double")
        return F.when(is_lossless, F.to_json(as_decimal.cast("variant"))).otherwise(
            token
        )

    def normalize_numbers(text: Column) -> Column:
        tokens = F.transform(
            F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0), normalize_token
        )
        return F.when(
            text.rlike(_DOUBLE_MARKER_PATTERN), F.array_join(tokens, "")
        ).otherwise(text)

    return once(F.to_json(value, {"ignoreNullFields": "false"}), normalize_numbers)


def violations(value: Column, schema: Column) -> Column:
    """Return a value's JSON Schema violations as a sorted array of ``path: keyword`` strings.

    Both arguments are variants, so each row can have its own schema. Supported keywords:

    - for any value ``type``, ``enum``, ``const``, ``$ref``, ``allOf``, ``anyOf``, ``oneOf``,
      ``not``, and ``if`` with ``then`` and ``else``;
    - for numbers ``minimum``, ``maximum``, their exclusive forms and ``multipleOf``;
    - for strings ``minLength``, ``maxLength`` and ``pattern`` (Java regex syntax);
    - for arrays ``items``, ``prefixItems``, ``contains``, ``minItems``, ``maxItems`` and
      ``uniqueItems``;
    - for objects ``required``, ``properties``, ``patternProperties``, ``additionalProperties``,
      ``minProperties`` and ``maxProperties``.

    A ``pattern`` that cannot be evaluated is a violation, as is a ``$ref`` that does not resolve
    within this schema. Other keywords, circular references and a null schema impose no constraints.
    """

    def make_state(level: Column, findings_by_level: Column) -> Column:
        return F.struct(level.alias("level"), findings_by_level.alias("found"))

    def descend(state: Column) -> Column:
        children = _flat_map(state["level"], lambda node: _child_nodes(node, schema))
        children = F.filter(children, lambda node: node["schema"].isNotNull())
        findings = _flat_map(state["level"], lambda node: _validate_node(node, schema))
        return make_state(children, F.array_prepend(state["found"], findings))

    def ascend(acc: Column, findings: Column) -> Column:
        def filter_violations(failed_scopes: Column) -> Column:
            return F.filter(
                findings, lambda finding: _is_violation(finding, failed_scopes)
            )

        return F.concat(acc, once(acc["scope"], filter_violations))

    def build_report(final_state: Column) -> Column:
        depth_errors = F.transform(
            final_state["level"], lambda node: _make_finding(node, F.lit("too deep"))
        )
        all_errors = F.aggregate(final_state["found"], depth_errors, ascend)
        root_errors = F.filter(all_errors, lambda finding: finding["scope"] == 0)
        messages = F.transform(
            root_errors,
            lambda error: F.concat_ws(": ", error["path"], error["keyword"]),
        )
        return F.sort_array(F.array_distinct(messages))

    root = _make_node(F.lit("$"), value, schema, F.lit(0).cast("bigint"))
    finding_type = (
        "struct<scope: bigint, path: string, keyword: string, options: array<bigint>>"
    )
    initial_state = make_state(
        F.array(root), F.array().cast(f"array<array<{finding_type}>>")
    )
    return once(_iterate_levels(descend, initial_state, _N_LOOPS), build_report)


def _iterate_levels(
    step: Callable[[Column], Column], initial_state: Column, n_loops: int
) -> Column:
    """Apply ``step`` to the traversal state repeatedly while its current level has nodes."""

    def advance(state: Column, _: Column) -> Column:
        next_state = (
            _iterate_levels(step, state, n_loops - 1) if n_loops > 1 else step(state)
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    return F.aggregate(F.array_repeat(F.lit(0), _LOOP_LENGTH), initial_state, advance)


def _make_node(path: Column, value: Column, schema: Column, scope: Column) -> Column:
    """Build a traversal node. ``refs`` tracks the references followed since reaching this value."""
    fields = {"path": path, "value": value, "kind": json_type(value), "schema": schema}
    fields |= {"scope": scope, "refs": F.array().cast("array<string>")}
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _child_nodes(node: Column, root_schema: Column) -> Column:
    """Return nodes for a value's properties or elements, and for each subschema applied to it."""

    def with_schema(schema: Column) -> Column:
        return node.withField("schema", schema)

    def expand_keyword(keyword: Column, rule: Column) -> Column:
        pointer = _try_cast_variant(rule, "string")
        ref_node = with_schema(_resolve_ref(root_schema, pointer))
        ref_node = ref_node.withField("refs", F.array_append(node["refs"], pointer))

        def with_scope(branch: Column, index: Column) -> Column:
            return branch.withField("scope", _branch_scope_id(node, keyword, index))

        nodes_by_keyword = {
            "$ref": F.when(~F.array_contains(node["refs"], pointer), F.array(ref_node)),
            "allOf": F.transform(_try_cast_variant(rule, _ARRAY), with_schema),
        }
        return _switch(keyword, nodes_by_keyword).otherwise(
            F.transform(_branch_nodes(node, keyword, rule), with_scope)
        )

    nested_nodes = _switch(
        node["kind"], {"object": _property_nodes(node), "array": _element_nodes(node)}
    )
    return F.concat(
        nested_nodes.otherwise(F.array()),
        _flat_map_properties(node["schema"], expand_keyword),
    )


def _property_nodes(node: Column) -> Column:
    def expand_property(properties: Column, name: Column, value: Column) -> Column:
        def match_pattern(pattern: Column, schema: Column) -> Column:
            return F.when(_safe_regexp_like(name, pattern), F.array(schema))

        def make_child(schema: Column) -> Column:
            return _make_node(
                F.concat_ws(".", node["path"], name), value, schema, node["scope"]
            )

        def default_to_additional(schemas: Column) -> Column:
            additional = F.array(get_json_field(node["schema"], "additionalProperties"))
            return F.when(F.size(schemas) > 0, schemas).otherwise(additional)

        pattern_schemas = _flat_map_properties(
            get_json_field(node["schema"], "patternProperties"), match_pattern
        )
        schemas = F.array_compact(
            F.array_append(pattern_schemas, F.try_element_at(properties, name))
        )
        return F.transform(once(schemas, default_to_additional), make_child)

    properties = get_json_field(node["schema"], "properties", _OBJECT)
    return once(
        properties,
        lambda props: _flat_map_properties(
            node["value"], partial(expand_property, props)
        ),
    )


def _element_nodes(node: Column) -> Column:
    def make_child(item: Column, index: Column) -> Column:
        prefix_schema = F.get(
            get_json_field(node["schema"], "prefixItems", _ARRAY), index
        )
        path = F.concat(node["path"], F.lit("["), index.cast("string"), F.lit("]"))
        return _make_node(
            path,
            item,
            F.coalesce(prefix_schema, get_json_field(node["schema"], "items")),
            node["scope"],
        )

    return F.transform(_try_cast_variant(node["value"], _ARRAY), make_child)


def _branch_nodes(node: Column, keyword: Column, rule: Column) -> Column:
    """Return one node per branch of a branching keyword, or null for any other keyword."""
    if_then_else = F.array(
        rule, *(get_json_field(node["schema"], name) for name in ("then", "else"))
    )
    subschemas = _try_cast_variant(rule, _ARRAY)
    schemas = {
        "anyOf": subschemas,
        "oneOf": subschemas,
        "not": F.array(rule),
        "if": if_then_else,
    }
    branches = F.transform(
        _switch(keyword, schemas), lambda schema: node.withField("schema", schema)
    )
    items = _try_cast_variant(node["value"], _ARRAY)
    item_nodes = F.transform(
        items, lambda item: _make_node(node["path"], item, rule, node["scope"])
    )
    return F.when(keyword == "contains", item_nodes).otherwise(branches)


def _branch_scope_id(node: Column, keyword: Column, index: Column) -> Column:
    return F.xxhash64(
        node["scope"], node["path"], F.to_json(node["schema"]), keyword, index
    )


def _resolve_ref(root_schema: Column, pointer: Column) -> Column:
    """Resolve a JSON Pointer such as ``#/$defs/Address``, returning null if it has no target."""

    def resolve_token(parent: Column, token: Column) -> Column:
        name = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        element = F.get(_try_cast_variant(parent, _ARRAY), token.try_cast("int"))
        return F.coalesce(
            F.try_element_at(_try_cast_variant(parent, _OBJECT), name), element
        )

    tokens = F.split(
        F.try_url_decode(F.replace(pointer, F.lit("+"), F.lit("%2B"))), "/"
    )
    return F.when(
        tokens[0] == "#",
        F.aggregate(F.slice(tokens, 2, F.size(tokens)), root_schema, resolve_token),
    )


def _make_finding(node: Column, keyword: Column) -> Column:
    branch_scopes = F.lit(None).cast("array<bigint>").alias("options")
    location_fields = (node[name].alias(name) for name in ("scope", "path"))
    return F.struct(*location_fields, keyword.alias("keyword"), branch_scopes)


def _validate_node(node: Column, root_schema: Column) -> Column:
    """Return findings for a node's failed rules, and for branching keywords to check bottom-up."""

    def validate_keyword(keyword: Column, rule: Column) -> Column:
        finding = _make_finding(node, keyword)

        def report_missing(name: Column) -> Column:
            return finding.withField("path", F.concat_ws(".", node["path"], name))

        branches = _branch_nodes(node, keyword, rule)
        scopes = F.transform(
            branches, lambda _, index: _branch_scope_id(node, keyword, index)
        )
        present_keys = F.map_keys(_try_cast_variant(node["value"], _OBJECT))
        missing_keys = F.array_except(
            _try_cast_variant(rule, "array<string>"), present_keys
        )
        is_dangling_ref = (keyword == "$ref") & _resolve_ref(
            root_schema, _try_cast_variant(rule, "string")
        ).isNull()
        return (
            F.when(keyword == "required", F.transform(missing_keys, report_missing))
            .when(
                is_dangling_ref | ~_satisfies_rule(node, keyword, rule),
                F.array(finding),
            )
            .when(
                keyword.isin(*_BRANCHING_KEYWORDS),
                F.array(finding.withField("options", scopes)),
            )
        )

    not_allowed = F.array(_make_finding(node, F.lit("not allowed")))
    is_false_schema = ~_try_cast_variant(node["schema"], "boolean")
    return F.when(is_false_schema, not_allowed).otherwise(
        _flat_map_properties(node["schema"], validate_keyword)
    )


def _satisfies_rule(node: Column, keyword: Column, rule: Column) -> Column:
    """Check a value against a rule that has no subschema. Returns null if it does not apply."""
    value, value_type = node["value"], node["kind"]
    number = F.when(value_type == "number", _try_cast_variant(value, "double"))
    text = F.when(value_type == "string", _try_cast_variant(value, "string"))
    items = _try_cast_variant(value, _ARRAY)
    bound = _try_cast_variant(rule, "double")
    n_items = F.when(value_type == "array", F.size(items))
    n_properties = F.when(
        value_type == "object", F.size(_try_cast_variant(value, _OBJECT))
    )
    n_distinct = F.size(F.array_distinct(F.transform(items, canonical_json)))
    # Prefer decimal arithmetic: with doubles, 0.3 is not a multiple of 0.1.
    decimal_remainder = F.try_mod(
        *(_try_cast_variant(operand, _DECIMAL) for operand in (value, rule))
    )
    remainder = F.when(
        value_type == "number", F.coalesce(decimal_remainder, F.try_mod(number, bound))
    )

    def has_type(name: Column) -> Column:
        return (name == value_type) | (
            (name == "integer") & (value_type == "number") & (number % 1 == 0)
        )

    def equals(other: Column) -> Column:
        same_text = (_try_cast_variant(other, "string") == text) & (
            json_type(other) == "string"
        )
        same_json = canonical_json(other) == canonical_json(value)
        return F.when(value_type == "string", same_text).otherwise(same_json)

    def exclusive_bound(inclusive_keyword: str) -> Column:
        """Return the exclusive bound. Older drafts use a boolean flag on ``inclusive_keyword``."""
        legacy_bound = F.when(
            _try_cast_variant(rule, "boolean"),
            get_json_field(node["schema"], inclusive_keyword, "double"),
        )
        return F.when(json_type(rule) == "boolean", legacy_bound).otherwise(bound)

    allowed_types = F.coalesce(
        _try_cast_variant(rule, "array<string>"),
        F.array(_try_cast_variant(rule, "string")),
    )
    checks = {
        "type": F.exists(allowed_types, has_type),
        "enum": F.exists(_try_cast_variant(rule, _ARRAY), equals),
        "const": equals(rule),
        "minimum": number >= bound,
        "maximum": number <= bound,
        "exclusiveMinimum": number > exclusive_bound("minimum"),
        "exclusiveMaximum": number < exclusive_bound("maximum"),
        "multipleOf": remainder == 0,
        "minLength": F.length(text) >= bound,
        "maxLength": F.length(text) <= bound,
        "pattern": F.when(
            value_type == "string",
            _safe_regexp_like(text, _try_cast_variant(rule, "string")),
        ),
        "minItems": n_items >= bound,
        "maxItems": n_items <= bound,
        "uniqueItems": F.when(
            _try_cast_variant(rule, "boolean"), n_items == n_distinct
        ),
        "minProperties": n_properties >= bound,
        "maxProperties": n_properties <= bound,
    }
    return _switch(keyword, checks)


def _is_violation(finding: Column, failed_scopes: Column) -> Column:
    """Check whether a finding is a violation, given the scopes that failed at deeper levels."""
    passed = F.transform(
        finding["options"], lambda scope: ~F.array_contains(failed_scopes, scope)
    )
    n_passed = F.array_size(F.array_remove(passed, False))
    failure_conditions = {
        "anyOf": n_passed == 0,
        "contains": n_passed == 0,
        "oneOf": n_passed != 1,
        "not": n_passed > 0,
        "if": ~F.when(passed[0], passed[1]).otherwise(passed[2]),
    }
    return _switch(finding["keyword"], failure_conditions).otherwise(True)


def _safe_regexp_like(text: Column, pattern: Column) -> Column:
    """Like ``regexp_like``, but an invalid pattern or a stack overflow does not fail the job."""
    unanchored_pattern = F.concat(F.lit("(?s:.*?)(?:"), pattern, F.lit(")(?s:.*)"))
    match_result = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("matches"), unanchored_pattern, text
    )
    return match_result.eqNullSafe("true")


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)


def _switch(key: Column, cases: Mapping[str, Column]) -> Column:
    return reduce(lambda acc, name: acc.when(key == name, cases[name]), cases, F)


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each item and flatten the results. Null arrays are treated as empty."""
    return F.coalesce(F.flatten(F.array_compact(F.transform(items, func))), F.array())


def _flat_map_properties(
    value: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``_flat_map`` to the key-value pairs of a JSON object."""
    entries = F.map_entries(_try_cast_variant(value, _OBJECT))
    return _flat_map(entries, lambda entry: func(entry["key"], entry["value"]))
