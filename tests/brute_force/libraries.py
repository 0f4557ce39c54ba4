"""Recursive reference implementations of value set resolution and measure library evaluation."""

from collections import defaultdict
from functools import cache

from tests.brute_force.dataset import member, parse_document
from tests.brute_force.expected import on_samples
from tests.brute_force.record import YEAR_2019
from tests.brute_force.values import (
    HOUR_MS,
    MeasurementPeriod,
    add_months,
    is_age_in_range,
    all_of,
    any_of,
    resolve_choice,
    codings,
    parse_period,
)


class UnresolvedValueSetError(Exception):
    pass


def load_resources(data, *tables):
    """Load resources from the given tables in file path order, skipping unparseable files."""
    files = sorted(
        (row["file_path"], row["json_text"]) for t in tables for row in data.table(t)
    )
    return [
        entry[2]
        for _, text in files
        for entry in (parse_document(text) or (None, []))[1]
    ]


def resolved_sets(resources):
    """Map each value set URL to its codes, or to None if it cannot be resolved."""
    definitions = defaultdict(list)
    for resource in resources:
        if (
            resource["resourceType"] == "ValueSet"
            and member(resource, "url", str) is not None
        ):
            definitions[resource["url"]].append(resource)

    def get_list(value, path):
        return member(value, path, list) or []

    def flatten_expansion(node):
        for entry in get_list(node, "contains"):
            if not member(entry, "abstract", bool):
                yield member(entry, "system", str), member(entry, "code", str)
            yield from flatten_expansion(entry)

    def resolve_clause(clause, ancestors):
        code_sets = [
            resolve_codes(url, ancestors) for url in get_list(clause, "valueSet")
        ]
        if concepts := get_list(clause, "concept"):
            system = member(clause, "system", str)
            code_sets.append(
                {(system, member(concept, "code", str)) for concept in concepts}
            )
        if get_list(clause, "filter") or not code_sets:
            raise UnresolvedValueSetError
        return set.intersection(*code_sets)

    def resolve_codes(url, ancestors):
        if url in ancestors or url not in definitions:
            raise UnresolvedValueSetError
        codes = set()
        for definition in definitions[url]:
            if member(definition, "expansion", dict) is not None:
                codes.update(flatten_expansion(definition["expansion"]))
                continue
            included, excluded = (
                {
                    c
                    for clause in get_list(definition, path)
                    for c in resolve_clause(clause, (*ancestors, url))
                }
                for path in ("compose.include", "compose.exclude")
            )
            codes |= included - excluded
        return {code for code in codes if None not in code}

    def try_resolve(url):
        try:
            return resolve_codes(url, ())
        except UnresolvedValueSetError:
            return None

    return {url: try_resolve(url) for url in definitions}


def iter_code_rows(valuesets):
    for url, codes in valuesets.items():
        if not codes:
            yield url, "unresolved" if codes is None else "empty", None, None
        yield from ((url, "resolved", *code) for code in codes or ())


@cache
def all_sets(data):
    return resolved_sets(
        load_resources(data, "valueset_files", "library_valueset_files")
    )


def evaluate_library(libraries, key, valuesets, record):
    """Evaluate a library's definitions for one patient. List results are sets of resource positions."""
    rows_by_position = {row["order"]: row for row in record.resources}

    def get_period(position):
        row = rows_by_position[position]
        for choice in ("visit", "cover", "effective", "onset", "performed"):
            if resolve_choice(row, choice)[0] != "none":
                return record.interval(row, choice)
        return parse_period(dict.fromkeys(("start", "end"), row.get("authored_on")))

    def matches_filter(library, expr, position):
        row = rows_by_position[position]
        period = get_period(position)
        bound = period and getattr(period, expr.get("bound", "start"))
        match expr["op"]:
            case "retrieve":
                concept = (
                    row.get("encounter_type")
                    or row.get("payer_type")
                    or row.get("code")
                )
                code_matches = (
                    valuesets[url] & set(codings(concept))
                    for url in expr.get("sets", ())
                )
                return row["resource_type"] == expr["type"] and (
                    "sets" not in expr or any(code_matches)
                )
            case "status":
                return row["status"] in expr["values"]
            case "below":
                value, unit = map(
                    (row.get("value_quantity") or {}).get, ("value", "unit")
                )
                return (
                    unit == expr["unit"] and value is not None and value < expr["value"]
                )
            case "overlaps":
                return YEAR_2019.overlaps(period)
            case "during":
                lookback_start = add_months(YEAR_2019.first, -12 * expr.get("years", 0))
                return MeasurementPeriod(lookback_start, YEAR_2019.last).has_instant(
                    bound
                )
        other_periods = filter(
            None, map(get_period, evaluate(library, expr["other"]) - {position})
        )
        return bound and any(
            other.start.form != "unbounded"
            and bound.hi + expr["min"] * HOUR_MS <= other.start.lo
            and other.start.hi <= bound.lo + expr["max"] * HOUR_MS
            for other in other_periods
        )

    def evaluate(library, expr):
        args = [evaluate(library, arg) for arg in expr.get("args", ())]
        operand = evaluate(library, expr["of"]) if "of" in expr else rows_by_position
        match expr["op"]:
            case "ref":
                for include in library.get("include", ()):
                    if include["alias"] == expr.get("alias"):
                        library = libraries[include["name"], include["version"]]
                [definition] = (
                    d for d in library["define"] if d["name"] == expr["definition"]
                )
                return evaluate(library, definition["expression"])
            case "union":
                return set().union(*args)
            case "count":
                return len(operand)
            case "exists":
                return len(operand) >= expr.get("min", 1)
            case "age":
                return is_age_in_range(
                    record.birth, YEAR_2019.opening, expr["min"], expr["max"]
                )
            case "gender":
                gender = record.patient["gender"]
                return None if gender is None else gender == expr["value"]
            case "and":
                return all_of(*args)
            case "or":
                return any_of(*args)
            case "not":
                return None if operand is None else not operand
        return {
            position for position in operand if matches_filter(library, expr, position)
        }

    return {
        d["name"]: evaluate(libraries[key], d["expression"])
        for d in libraries[key]["define"]
    }


@on_samples
def resolve_valuesets(data):
    return iter_code_rows(all_sets(data))


@on_samples
def measure_version_impact(data):
    def format_value(value):
        return "null" if value is None else str(value).lower()

    libraries = {
        (r["name"], r["version"]): r for r in load_resources(data, "library_files")
    }
    for file in data.charts:
        old_results, new_results = (
            evaluate_library(
                libraries, ("lipid-care", version), all_sets(data), file.record
            )
            for version in ("1.0.0", "2.0.0")
        )
        for name in old_results.keys() & new_results.keys():
            old = old_results[name]
            new = new_results[name]
            key = (file.file_path, file.patient_id, name)
            if old != new and isinstance(old, set) and isinstance(new, set):
                yield *key, format_value(len(old)), format_value(len(new)), len(
                    new - old
                ), len(old - new)
            elif (
                format_value(old) != format_value(new)
                and not isinstance(old, set)
                and not isinstance(new, set)
            ):
                yield *key, format_value(old), format_value(new), None, None


def _walk_json(value, path):
    """Recursively yield (path, key or index, value) for every descendant of a JSON value."""
    fields = value.items() if isinstance(value, dict) else ()
    for name, child in enumerate(value) if isinstance(value, list) else fields:
        child_path = (
            f"{path}[{name}]" if isinstance(name, int) else f"{path}.{name}".lstrip(".")
        )
        yield child_path, name, child
        yield from _walk_json(child, child_path)


def _iter_extension_rows(resource, path):
    for child_path, name, items in _walk_json(resource, path):
        if name == "extension" and isinstance(items, list):
            urls = [member(item, "url", str) for item in items]
            for index, (url, item) in enumerate(zip(urls, items)):
                if isinstance(item, dict):
                    value_keys = [
                        k for k in item if k.startswith("value") and item[k] is not None
                    ]
                    value_key = min(value_keys, default=None)
                    value_fields = (
                        value_key,
                        value_key and member(item, value_key, str),
                        item.get(value_key),
                    )
                    yield f"{child_path}[{index}]", url, (
                        None if url is None else urls.count(url)
                    ), *value_fields


@on_samples
def element_extensions(data):
    for table in ("bundle_files", "partner_files"):
        for file in data.table(table):
            root, entries = parse_document(file["json_text"]) or (None, [])
            paths = {id(value): path for path, _, value in _walk_json(root, "")}
            for position, (_, _, resource) in enumerate(entries):
                for row in _iter_extension_rows(resource, paths.get(id(resource), "")):
                    yield table, file["file_path"], position, resource[
                        "resourceType"
                    ], *row
