"""SQL expressions for parsing and serializing JSON documents with an unreliable schema."""

from __future__ import annotations

# Captures a run of JSON with no whitespace outside string literals, then matches the whitespace after it.
_JSON_WHITESPACE_PATTERN = r'((?:[^"\s]++|"(?:[^"\\]++|\\.)*+")*+)\s*+'


def parse_json_payload(body: str, path: str = "", kind: str = "variant") -> str:
    """Parse the string `body` once into a struct of `fault` and `value`.

    `value` is the element at the dotted `path`, cast to type `kind`. A field or array element that
    can't be cast becomes null without affecting the others. `fault` is 'no_body' for null or
    empty input, 'not_json' if the input is not exactly one JSON value, and null otherwise.
    """
    # Spark stops parsing after the first JSON value and would accept trailing text. In
    # [body, sentinel], the sentinel is the second element only if the body is one complete value.
    sentinel = f"xxhash64({body})"
    parsed_array = f"try_parse_json(concat('[', {body}, ',', string({sentinel}), ']'))"
    is_json = f"(try_variant_get(document, '$[1]', 'bigint') <=> {sentinel})"
    error_code = f"CASE WHEN {body} IS NULL OR {body} = '' THEN 'no_body' WHEN NOT {is_json} THEN 'not_json' END"
    value = f"IF({is_json}, try_variant_get(document, '$[0]{'.' if path else ''}{path}', '{kind}'), NULL)"
    # Bind the document to a lambda variable so that Catalyst doesn't parse it again for each reference.
    return f"transform(array({parsed_array}), document -> struct({error_code} AS fault, {value} AS value))[0]"


def minify_json(body: str) -> str:
    """Strip whitespace outside string literals, leaving the rest of `body` unchanged. Return null for invalid JSON."""
    is_json = f"{parse_json_payload(body, kind='boolean')}.fault IS NULL"
    return f"IF({is_json}, regexp_replace({body}, r'{_JSON_WHITESPACE_PATTERN}', '$1'), NULL)"


def strict_cast_variant(value: str, kind: str) -> str:
    """Cast the variant `value` to type `kind` if it is a compatible JSON number or boolean; otherwise return null.

    Unlike a regular cast, this rejects "12", 12.5 and true as integers, but it accepts 12.0 and 1.2e1.
    Decimals are rounded from their text representation, with ties away from zero.
    """
    if kind == "boolean":
        return f"try_element_at(map('true', true, 'false', false), to_json({value}))"
    direct_cast = f"try_cast(to_json({value}) AS {kind})"
    if kind not in ("int", "bigint"):
        return direct_cast
    as_double = f"try_cast(to_json({value}) AS double)"
    # Scientific notation is parsed as a double. From 2^53 upward, only 15 significant digits are reliable.
    digits = (
        f"format_string(IF(abs({as_double}) < {2**53}, '%.0f', '%.14e'), {as_double})"
    )
    is_integral = (
        f"{as_double} % 1 = 0 AND try_cast(to_json({value}) AS decimal(38,18)) % 1 = 0"
    )
    integral_value = f"IF({is_integral} AND try_cast({digits} AS double) = {as_double}, try_cast({digits} AS decimal(19,0)), NULL)"
    return f"coalesce({direct_cast}, try_cast({integral_value} AS {kind}))"


def json_type(value: str) -> str:
    """Return the JSON type of the variant `value`: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return f"""CASE split_part(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""
