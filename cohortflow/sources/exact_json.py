"""Parse JSON of any size and depth, preserving the source text of its values.

This is a slow fallback for the few documents that Spark's parser rejects or would alter. Objects
become dicts, arrays become lists, and scalars are kept as raw JSON text.
"""

import json
import math
import re
from collections.abc import Iterator

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(
        [\[\]{}:,]
        | "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
        | true | false | null | \Z
    )""",
    re.VERBOSE,
)
# JSON strings can't contain raw line breaks, so removing these only affects formatting.
_LINE_BREAKS = re.compile(r"[\n\r][ \t\n\r]*")
_MAX_NUMBER_LENGTH = 100
_MAX_KEY_LENGTH = 10_000
# A variant is limited to 128 MiB and 1,000 nesting levels. The (max depth, max string length)
# pairs below are tried in order until the resource fits.
_VARIANT_BYTES = 100 << 20
_TRUNCATION_LIMITS = ((900, math.inf), (900, 1 << 16), (3, 1 << 10))


class JsonObject(dict):
    """A JSON object with its start and end offsets in the source text."""

    start = end = 0


JsonValue = JsonObject | list | str


def load(text: str) -> JsonValue:
    """Parse a single JSON value or raise ValueError. Duplicate keys keep their last value."""
    position = 0

    def next_token() -> str:
        nonlocal position
        match = _TOKEN.match(text, position)
        expect(match is not None)
        position = match.end()
        return match[1]

    def expect(condition: bool) -> None:
        if not condition:
            raise ValueError(f"no JSON at character {position}")

    stack, token = [[]], next_token()
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            expect(token.startswith('"') and next_token() == ":")
            key, token = (
                json.loads(token) if "\\" in token else token[1:-1]
            ), next_token()
        else:
            key = len(parent)
            parent.append(None)
        expect(token not in ("", "]", "}", ":", ","))
        parent[key] = value = (
            JsonObject() if token == "{" else [] if token == "[" else token
        )
        if token == "{":
            value.start = position - 1
        token = next_token()
        if not isinstance(value, str):
            stack.append(value)
            if token != _get_brackets(value)[1]:
                continue
        while len(stack) > 1 and token == _get_brackets(stack[-1])[1]:
            if isinstance(container := stack.pop(), dict):
                container.end = position
            token = next_token()
        if len(stack) == 1:
            expect(token == "")
            return stack[0][0]
        expect(token == ",")
        token = next_token()


def serialize_json(
    value: JsonValue, max_depth: float = math.inf, max_chars: float = math.inf
) -> str:
    """Serialize a value, nulling containers past `max_depth` and truncating strings to `max_chars`."""
    parts, stack = [], [(value, 0)]
    while stack:
        item, depth = stack.pop()
        if isinstance(item, str):
            is_too_long = len(item) > max_chars and item[0] == item[-1] == '"'
            parts.append(
                json.dumps(json.loads(item)[:max_chars]) if is_too_long else item
            )
        elif depth >= max_depth:
            parts.append("null")
        else:
            opening, closing = _get_brackets(item)
            inner_parts = []
            for key, member in members(item):
                inner_parts += [
                    ",",
                    f"{json.dumps(key)}:" if opening == "{" else "",
                    member,
                ]
            stack += (
                (part, depth + 1)
                for part in reversed([opening, *inner_parts[1:], closing])
            )
    return "".join(parts)


def members(value: JsonValue) -> Iterator[tuple[str | int, JsonValue]]:
    """Iterate over an object's (key, value) or a list's (index, item) pairs. Scalars have none."""
    if isinstance(value, dict):
        return iter(value.items())
    return enumerate(value if isinstance(value, list) else ())


def decode_string(value: JsonValue | None) -> str | None:
    """Decode a JSON string, or return None for any other value.

    Unpaired surrogates can't be encoded as UTF-8, so they are replaced with "?".
    """
    if isinstance(value, str) and value.startswith('"'):
        return json.loads(value).encode(errors="replace").decode()
    return None


def split_document(text: str, with_bundles: bool = False) -> dict | None:
    """Return a document's `root_type` and `resources` (depth first), or None if it is invalid.

    Each resource has its Bundle nesting `depth`, its `path`, its single-line `source` text, and a
    wrapping `entry` truncated to fit in a variant. If `with_bundles` is set, Bundles are included
    too, with an empty source and with each child resource reduced to its type.
    """
    try:
        root = load(text)
    except ValueError:
        return None
    if _get_resource_type(root) is None:
        return None
    resources = []
    stack = [({"resource": root}, 0, "")]
    while stack:
        entry, depth, path = stack.pop()
        resource = entry["resource"]
        is_bundle = _get_resource_type(resource) == "Bundle"
        if is_bundle and isinstance(resource.get("entry"), list):
            for index, child in reversed(list(members(resource["entry"]))):
                if (
                    isinstance(child, dict)
                    and _get_resource_type(child.get("resource")) is not None
                ):
                    child_entry = {
                        "fullUrl": child.get("fullUrl", "null"),
                        "resource": child["resource"],
                    }
                    stack.append(
                        (child_entry, depth + 1, f"{path}entry[{index}].resource.")
                    )
                    child["resource"] = {
                        "resourceType": child["resource"]["resourceType"]
                    }
        if with_bundles or not is_bundle:
            source = (
                ""
                if is_bundle
                else _LINE_BREAKS.sub("", text[resource.start : resource.end])
            )
            resources.append(
                dict(
                    depth=depth,
                    path=path,
                    source=source,
                    entry=_truncate_for_variant(entry),
                )
            )
    return {"root_type": _get_resource_type(root), "resources": resources}


def _get_resource_type(value: JsonValue | None) -> str | None:
    return decode_string(value.get("resourceType")) if isinstance(value, dict) else None


def _get_brackets(container: JsonValue) -> str:
    return "{}" if isinstance(container, dict) else "[]"


def _truncate_for_variant(entry: dict) -> str:
    """Serialize an entry, truncated to the limits of Spark's parser.

    The result is only used to extract columns, never for JSON output.
    """
    stack = [entry]
    while stack:
        container = stack.pop()
        for key, member in list(members(container)):
            if len(str(key)) > _MAX_KEY_LENGTH:
                del container[key]
            elif not isinstance(member, str):
                stack.append(member)
            elif len(member) > _MAX_NUMBER_LENGTH and not member.startswith('"'):
                container[key] = repr(float(member)).replace("inf", "1e999")
    for max_depth, max_chars in _TRUNCATION_LIMITS:
        if (
            len((text := serialize_json(entry, max_depth, max_chars)).encode())
            <= _VARIANT_BYTES
        ):
            break
    return text
