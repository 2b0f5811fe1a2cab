"""JSON payload parsing, schema-based extraction and schemaless traversal."""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Variant types accepted for each declared type. Spark's own casts would also coerce 7 to "7".
_ACCEPTED_TYPES = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
}
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)

# Spark's parser rejects valid JSON beyond these limits. Texts up to 1,000 bytes cannot exceed them.
_MAX_DEPTH = _MAX_DIGITS = 1000
_MAX_KEY_CHARS = 50_000
_MAX_STRING_CHARS = 20_000_000

# Maximum nesting depth for Python recursion and for the variant of an oversized payload.
_SAFE_DEPTH = 200


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a variant, or SQL null if invalid. The literal ``null`` is valid JSON.

    The rare long text that Spark rejects falls back to Python's ``json``, which has no size limits.
    If it is valid, the variant keeps everything it can represent: fields with oversized keys are
    dropped, and oversized strings and very deeply nested values become null. The input text is
    never truncated.
    """
    is_long = F.octet_length(text) > min(_MAX_DEPTH, _MAX_DIGITS)
    rejected_text = F.when(is_long & F.try_parse_json(text).isNull(), text)
    return F.try_parse_json(
        F.coalesce(F.arrow_udf(_normalize_for_spark, "string")(rejected_text), text)
    )


def json_type(text: Column) -> Column:
    """Return the type of the top-level value of valid JSON text."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    first_char = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    return F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))


def cast_variant(value: Column, schema: DataType) -> Column:
    """Cast a variant to ``schema``, nulling only the values that are missing or mistyped."""
    if isinstance(schema, StructType):
        return F.struct(
            *(
                cast_variant(_get_field(value, f.name), f.dataType).alias(f.name)
                for f in schema
            )
        )
    if isinstance(schema, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(
            elements, lambda element: cast_variant(element, schema.elementType)
        )
    return _cast_scalar(value, schema.simpleString())


def get_string_field(document: Column, name: str) -> Column:
    """Return the top-level string field ``name`` of a JSON object, or null if there is none."""
    return _cast_scalar(_get_field(document, name), "string")


def _get_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def _cast_scalar(value: Column, sql_type: str) -> Column:
    actual_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        actual_type.isin(*_ACCEPTED_TYPES[sql_type]), value.try_cast(sql_type)
    )


def json_leaves(text: Column) -> Column:
    """Flatten valid JSON text into its scalars and empty containers, each with its JSON Pointer."""
    leaf_schema = (
        "struct<path string, json_type string, text_value string, number_value double>"
    )
    return F.arrow_udf(_extract_leaves, f"array<{leaf_schema}>")(text)


def json_shape(text: Column) -> Column:
    """Count values by path and type in valid JSON text, using ``*`` for array indices."""
    return F.arrow_udf(
        _compute_shapes, "array<struct<path string, json_type string, n bigint>>"
    )(text)


def _normalize_for_spark(texts: pa.Array) -> pa.Array:
    """Reserialize each valid JSON text within Spark's parser limits. Invalid texts become null."""

    def serialize(value: object, depth: int) -> str:
        if depth > _SAFE_DEPTH or (
            isinstance(value, str) and _utf16_length(value) > _MAX_STRING_CHARS
        ):
            return "null"
        if isinstance(value, list):
            return f"[{','.join(serialize(child, depth + 1) for child in value)}]"
        if isinstance(value, dict):
            keys = (key for key in value if _utf16_length(key) <= _MAX_KEY_CHARS)
            members = (
                f"{json.dumps(key)}:{serialize(value[key], depth + 1)}" for key in keys
            )
            return f"{{{','.join(members)}}}"
        text = json.dumps(value)
        return text.replace("Infinity", "1e999") if isinstance(value, float) else text

    def try_normalize(text: str | None) -> str | None:
        try:
            return text and serialize(_decode_json(text, _parse_int_or_float), 0)
        except ValueError:
            return None

    if texts.null_count == len(texts):
        return texts
    return pa.array(map(try_normalize, texts.to_pylist()), texts.type)


def _utf16_length(text: str) -> int:
    """Return the length in UTF-16 code units, matching Java's ``String.length``."""
    return (
        len(text)
        if text.isascii()
        else len(text.encode("utf-16-le", "surrogatepass")) // 2
    )


def _parse_int_or_float(digits: str) -> int | float:
    return int(digits) if len(digits) <= 20 else float(digits)


def _decode_json(text: str, parse_int: Callable[[str], object]) -> object:
    """Decode JSON of any nesting depth. Like Spark, reject ``NaN`` and duplicate keys.

    ``json`` is recursive, so deeply nested text is decoded in layers, innermost first. Each layer
    leaves a ``NaN`` placeholder in its parent, which is then replaced with the decoded value.
    """

    def decode_layer(fragments: list[str], nested_values: list[object]) -> object:
        def resolve_placeholder(_name: str) -> object:
            if not nested_values:
                raise ValueError("not a JSON value")
            return nested_values.pop()

        nested_values.reverse()
        hooks = {
            "parse_constant": resolve_placeholder,
            "object_pairs_hook": _reject_duplicate_keys,
        }
        return json.loads("".join(fragments), parse_int=parse_int, **hooks)

    layers, depth, offset = [([], [])], 0, 0
    may_be_deep = text.count("[") + text.count("{") >= _SAFE_DEPTH
    for token in _STRING_OR_BRACKET.finditer(text) if may_be_deep else ():
        if token[0] in "[{":
            depth += 1
            if depth == _SAFE_DEPTH * len(layers):
                layers[-1][0].append(f"{text[offset : token.start()]} NaN ")
                layers.append(([], []))
                offset = token.start()
        elif token[0] in "]}":
            if depth and depth == _SAFE_DEPTH * (len(layers) - 1):
                fragments, nested_values = layers.pop()
                layers[-1][1].append(
                    decode_layer(
                        [*fragments, text[offset : token.end()]], nested_values
                    )
                )
                offset = token.end()
            depth -= 1
    if len(layers) > 1:
        raise ValueError("a bracket never closes")
    fragments, nested_values = layers[0]
    return decode_layer([*fragments, text[offset:]], nested_values)


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _walk_json(text: str, positions: bool) -> Iterator[tuple[str, str, object]]:
    """Yield each node's path, type and value. Spark expressions cannot recurse to unknown depth."""
    try:
        stack = [("", json.JSONDecoder(parse_int=float).raw_decode(text.lstrip())[0])]
    except RecursionError:
        stack = [("", _decode_json(text, float))]
    while stack:
        path, value = stack.pop()
        yield path, _TYPE_NAMES.get(type(value), "null"), value
        if isinstance(value, dict):
            for key, child in value.items():
                escaped_key = (
                    _replace_lone_surrogates(key).replace("~", "~0").replace("/", "~1")
                )
                stack.append((f"{path}/{escaped_key}", child))
        elif isinstance(value, list):
            for index, child in enumerate(value):
                stack.append((f"{path}/{index if positions else '*'}", child))


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else _LONE_SURROGATE.sub("\ufffd", text)


def _extract_leaves(texts: pa.Array) -> pa.Array:
    def iter_leaves(text: str) -> Iterator[tuple]:
        for path, type_name, value in _walk_json(text, positions=True):
            if type_name == "string":
                yield path, type_name, _replace_lone_surrogates(value), None
            elif type_name == "number":
                yield path, type_name, None, value
            elif type_name == "boolean":
                yield path, type_name, json.dumps(value), None
            elif not value:
                yield path, type_name, None, None

    fields = {
        "path": "str",
        "json_type": "str",
        "text_value": "str",
        "number_value": "double",
    }
    return _to_struct_list_array(
        fields, [list(iter_leaves(text)) for text in texts.to_pylist()]
    )


def _compute_shapes(texts: pa.Array) -> pa.Array:
    def compute_shape(text: str) -> list[tuple]:
        counts = Counter(
            (path, type_name)
            for path, type_name, _ in _walk_json(text, positions=False)
        )
        return [(path, type_name, n) for (path, type_name), n in counts.items()]

    fields = {"path": "str", "json_type": "str", "n": "int64"}
    return _to_struct_list_array(
        fields, [compute_shape(text) for text in texts.to_pylist()]
    )


def _to_struct_list_array(
    fields: dict[str, str], values: list[list[tuple]]
) -> pa.Array:
    return pa.array(values, pa.list_(pa.struct(fields)))
