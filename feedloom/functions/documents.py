"""Strict parsing of JSON bodies against a declared schema.

The reference behaviour is to parse a body as a variant and cast each value individually. ``from_json`` is about
three times as fast, but it coerces objects and booleans to strings, reformats floats, keeps duplicate keys, and
discards a whole array if one element is malformed. Its result is used only when none of these cases is detected,
so a record parses identically whether its page takes the fast path or the variant fallback.

Both parsers stop after the first value and ignore trailing content. To detect this, the body is wrapped in a
two-element array whose last element must be a sentinel holding the body's own digest, which a body cannot forge.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from feedloom.schemas import TEXT, struct

DOCUMENT = "_document"
_DIGEST = "_digest"
_END_MARK = f"""concat(',{{"_end_of_body":"', {_DIGEST}, '"}}')"""
_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}

# Group 1 is everything before the next number with a fraction or exponent outside a string; group 2 is that number.
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def with_document(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``body`` into a ``DOCUMENT`` column of type ``schema``; null unless it is exactly one valid JSON value.

    Missing or mistyped fields become null, except that a number in a string field keeps its original literal.
    For duplicate keys, the last value is used. The column is produced by a generator, which prevents Catalyst
    from re-parsing the body in every filter that references it.
    """
    schema_with_sentinel = struct(schema, _end_of_body=TEXT)
    return _with_parsed_json(
        df,
        f"coalesce({_fast_parse_sql(schema_with_sentinel)}, {_carefully(schema_with_sentinel)})",
    )


def with_variant(df: DataFrame) -> DataFrame:
    """Parse ``body`` into a variant ``DOCUMENT`` column; null unless it is exactly one valid JSON value."""
    return _with_parsed_json(
        df, f"try_variant_get(get({_parse_single_value_sql('body')}, 0), '$[0]')"
    )


def to_json_text(value: Column) -> Column:
    """Serialize a variant to a JSON string. String columns are assumed to contain JSON already."""
    return F.when(
        F.typeof(value) == "variant", F.to_json(value.cast("variant"))
    ).otherwise(value.cast("string"))


def _with_parsed_json(df: DataFrame, parse_sql: str) -> DataFrame:
    """Add ``parse_sql`` as ``DOCUMENT``. Configures the session to accept duplicate keys, which are valid JSON."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    hashed_df = df.withColumn(_DIGEST, F.md5("body"))
    return hashed_df.selectExpr("*", f"explode(array({parse_sql})) AS {DOCUMENT}").drop(
        _DIGEST
    )


def _fast_parse_sql(schema: StructType) -> str:
    """Build SQL that parses the body with ``from_json``, returning null if the result may be incorrect."""
    body = "body"
    for name in _iter_map_field_names(schema):
        # Services often send [] for an empty object, so replace it with null to stay on the fast path.
        body = f"""replace({body}, '"{name}":[]', '"{name}":null')"""
    wrapper_ddl = struct(bodies=ArrayType(schema), unfit=TEXT).simpleString()
    options = ", ".join(f"'{key}', '{value}'" for key, value in _STANDARD_JSON.items())
    parsed = f"""from_json(concat('{{"bodies":[', {body}, {_END_MARK}, ']}}'), '{wrapper_ddl}', map({options}))"""
    is_fully_parsed = f"parsed.unfit IS NULL AND size(parsed.bodies) = 2 AND get(parsed.bodies, 1)._end_of_body = {_DIGEST}"
    is_fast_path_safe = (
        f"({_needs_fallback_sql('get(parsed.bodies, 0)', schema)}) IS NOT TRUE"
    )
    if "variant" in wrapper_ddl:
        is_fast_path_safe += (
            r" AND NOT (contains(body, '1.00') AND body RLIKE r':\s*1\.00+\s*[,}]')"
        )
    return f"get(get(filter(array({parsed}), parsed -> if({is_fully_parsed}, {is_fast_path_safe}, false)), 0).bodies, 0)"


def _iter_map_field_names(kind: DataType) -> Iterator[str]:
    match kind:
        case ArrayType():
            yield from _iter_map_field_names(kind.elementType)
        case StructType():
            for field in kind:
                yield from (
                    [field.name]
                    if isinstance(field.dataType, MapType)
                    else _iter_map_field_names(field.dataType)
                )


def _needs_fallback_sql(value: str, kind: DataType) -> str:
    """Build a SQL predicate that checks whether any part of a value may differ from the variant parser's result."""
    match kind:
        case StructType():
            return " OR ".join(
                _needs_fallback_sql(f"{value}.{field.name}", field.dataType)
                for field in kind
            )
        case ArrayType():
            return f"exists({value}, element -> {_needs_fallback_sql('element', kind.elementType)})"
        case MapType():
            has_duplicate_keys = (
                f"array_size(array_distinct(map_keys({value}))) < size({value})"
            )
            return f"{has_duplicate_keys} OR {_needs_fallback_sql(f'map_values({value})', ArrayType(kind.valueType))}"
        case StringType():
            is_container = f"startswith({value}, '{{') OR startswith({value}, '[')"
            is_float = rf"""{value} < ':' AND {value} RLIKE r'^(-?\d+\.\d+(E-?\d+)?|"?-?Infinity"?)$'"""
            return f"{is_container} OR {value} = 'true' OR {value} = 'false' OR ({is_float})"
        case VariantType():
            return f"schema_of_variant({value}) = 'DOUBLE'"
    return "false"


def _parse_single_value_sql(body: str) -> str:
    """Build SQL for an array holding the ``[body, sentinel]`` variant; empty unless the body is one JSON value."""
    parsed = f"try_parse_json(concat('[', {body}, {_END_MARK}, ']'))"
    return f"filter(array({parsed}), parsed -> try_variant_get(parsed, '$[1]._end_of_body', 'string') = {_DIGEST})"


def _carefully(schema: StructType) -> str:
    """Build the fallback SQL that parses the body via a variant, returning null unless it is one JSON value.

    Variants do not preserve float formatting, so each float literal is parsed as a string prefixed with the digest.
    """
    body = f"""regexp_replace(body, r'{_NEXT_FRACTION}', concat('$1"', {_DIGEST}, '$2"'))"""
    with_variant_leaves = f"transform({_parse_single_value_sql(body)}, parsed -> try_variant_get(parsed, '$[0]', '{_variant_leaf_type(schema)}'))"
    return f"get({_cast_leaves_sql(with_variant_leaves, ArrayType(schema))}, 0)"


def _variant_leaf_type(kind: DataType) -> str:
    """Return the DDL for ``kind`` with every scalar replaced by a variant, so a cast resolves only the containers."""
    match kind:
        case StructType():
            return f"struct<{', '.join(f'{field.name}: {_variant_leaf_type(field.dataType)}' for field in kind)}>"
        case ArrayType():
            return f"array<{_variant_leaf_type(kind.elementType)}>"
        case MapType():
            return f"map<string, {_variant_leaf_type(kind.valueType)}>"
    return "variant"


def _cast_leaves_sql(value: str, kind: DataType) -> str:
    """Build SQL that casts a value's variant leaves to the types declared in ``kind``."""
    match kind:
        case StructType():
            field_exprs = (
                f"'{field.name}', {_cast_leaves_sql(f'{value}.{field.name}', field.dataType)}"
                for field in kind
            )
            return f"named_struct({', '.join(field_exprs)})"
        case ArrayType():
            return f"transform({value}, element -> {_cast_leaves_sql('element', kind.elementType)})"
        case MapType():
            return f"transform_values({value}, (key, element) -> {_cast_leaves_sql('element', kind.valueType)})"
        case LongType():
            return f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS BIGINT), NULL)"
        case StringType():
            is_string_or_number = (
                f"schema_of_variant({value}) RLIKE '^(STRING|BIGINT|DECIMAL|DOUBLE)'"
            )
            return f"if({is_string_or_number}, replace(try_cast({value} AS STRING), {_DIGEST}), NULL)"
        case VariantType():
            return _restore_floats_sql(value)
    raise TypeError(f"JSON fields cannot be declared as {kind.simpleString()}")


def _restore_floats_sql(value: str) -> str:
    """Build SQL that converts a variant's digest-prefixed float strings back to numbers.

    Literals such as ``1.00`` and ``1e0`` stay strings, because as numbers they would be indistinguishable from
    ``1`` and ``1.0``.
    """
    literal = f"""regexp_replace(to_json({value}), concat('"', {_DIGEST}, '([^"]*)"'), '$1')"""
    is_noncanonical_one = f"try_cast({literal} AS DOUBLE) = 1 AND {literal} <> '1.0'"
    restored = f"if({is_noncanonical_one}, CAST({literal} AS VARIANT), from_json({literal}, 'variant'))"
    return f"if(contains(to_json({value}), {_DIGEST}), {restored}, {value})"
