"""Element definitions used to validate resources.

The table has one row per element, with columns `owner` (the parent type), `name`, `types` (several
for a choice element), `required`, `repeats` and `codes` (the allowed codes, if restricted).
"""

import configparser
import re
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.relational import get_last_row_per_key
from cohortflow.sources.bundles import explode_resources
from cohortflow.sources.datatypes import (
    INTEGER,
    STRING,
    UnwrappedMember,
    ArrayOf,
    Struct,
)
from cohortflow.sources.valuesets import read_valueset_files, extract_valueset_terms
from cohortflow.storage import materialize

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PARTIAL_DATE_PATTERN = r"(?!0000)\d{4}(-\d\d){0,2}"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?"
_INSTANT_PATTERN = (
    rf"{_DATE_PATTERN}T{_TIME_PATTERN}(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"
)


class Primitive(NamedTuple):
    json_kind: str
    pattern: str | None = None


# R4 primitive types, each with its JSON type and the regex its text must match.
PRIMITIVES = {
    "base64Binary": Primitive("string", r"[\sA-Za-z0-9+/=]+"),
    "boolean": Primitive("boolean"),
    "canonical": Primitive("string", r"\S+"),
    "code": Primitive("string", r"\S++(\s\S++)*+"),
    "date": Primitive("string", _PARTIAL_DATE_PATTERN),
    "dateTime": Primitive("string", f"{_INSTANT_PATTERN}|{_PARTIAL_DATE_PATTERN}"),
    "decimal": Primitive("number"),
    "id": Primitive("string", r"[A-Za-z0-9.-]{1,64}"),
    "instant": Primitive("string", _INSTANT_PATTERN),
    "integer": Primitive("number", r"-?\d{1,10}"),
    "markdown": Primitive("string"),
    "oid": Primitive("string", r"urn:oid:[0-2](\.(0|[1-9]\d*))++"),
    "positiveInt": Primitive("number", r"[1-9]\d{0,9}"),
    "string": Primitive("string"),
    "time": Primitive("string", _TIME_PATTERN),
    "unsignedInt": Primitive("number", r"\d{1,10}"),
    "uri": Primitive("string", r"\S+"),
    "url": Primitive("string", r"\S+"),
    "uuid": Primitive("string", r"urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "xhtml": Primitive("string"),
}
DATE_TYPES = ("date", "dateTime", "instant")
INTEGER_TYPES = ("integer", "positiveInt", "unsignedInt")

_ELEMENT_BASE = "id string, extension* Extension"
_BACKBONE_BASE = f"{_ELEMENT_BASE}, modifierExtension* Extension"
_RESOURCE_BASE = """id id, meta Meta, implicitRules uri, language code, text Narrative,
    contained* Resource, extension* Extension, modifierExtension* Extension"""
_QUANTITY_SUBTYPES = ("Age", "Count", "Distance", "Duration")


def load_builtin_elements(spark: SparkSession) -> DataFrame:
    """Load the elements for the chart resource types, Bundle, Immunization and their datatypes."""
    config = configparser.ConfigParser(delimiters=":", interpolation=None)
    config.optionxform = str
    config.read_string((files(__package__) / "r4_elements.txt").read_text())
    datatypes = dict(config["datatypes"])
    datatypes |= dict.fromkeys(_QUANTITY_SUBTYPES, datatypes["Quantity"])
    value_types = {name for name in (*PRIMITIVES, *datatypes) if "." not in name}
    value_types -= {"xhtml", "Element", "Narrative"}
    datatypes["Extension"] = f"url! uri, value {'|'.join(sorted(value_types))}"

    type_specs = {
        name: f"{_ELEMENT_BASE}, {declared}" for name, declared in datatypes.items()
    }
    for name, declared in config["resources"].items():
        type_specs[name] = (
            f"{_BACKBONE_BASE if '.' in name else _RESOURCE_BASE}, {declared}"
        )
    element_pattern = re.compile(r"(\w+)(!?)(\*?) ([\w.|]+)(?:=([^,\s]+))?")
    rows = [
        {
            "owner": owner,
            "name": name,
            "types": (
                [f"{owner}.{name}"] if type_names == "." else type_names.split("|")
            ),
            "required": bool(required),
            "repeats": bool(repeats),
            "codes": codes.split("/") if codes else None,
        }
        for owner, spec in type_specs.items()
        for name, required, repeats, type_names, codes in element_pattern.findall(spec)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


_ELEMENT_DEFINITION = Struct(
    path=STRING,
    min=INTEGER,
    max=STRING,
    contentReference=STRING,
    type=ArrayOf(UnwrappedMember("code", STRING)),
    binding=Struct(strength=STRING, valueSet=STRING),
)
_STRUCTURE_DEFINITION = Struct(
    derivation=STRING, snapshot=UnwrappedMember("element", ArrayOf(_ELEMENT_DEFINITION))
)


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read elements from StructureDefinition files, such as those HL7 publishes for all of R4.

    Profiles that only constrain a type are skipped. If a type is defined more than once, the file
    whose path sorts last takes precedence. A required binding restricts an element to the codes of
    its ValueSet, provided the files fully enumerate them.
    """
    # The few elements that are typed with a FHIRPath URL, such as ids, are strings in JSON.
    declared_types = "transform(type, code -> IF(contains(code, '/'), 'string', code))"
    types_expr = f"""CASE
        WHEN contentReference IS NOT NULL THEN array(substring_index(contentReference, '#', -1))
        WHEN get(type, 0) IN ('BackboneElement', 'Element') THEN array(path)
        ELSE array_distinct({declared_types})
    END"""
    parsed_files = materialize(read_valueset_files(spark, path, verbatim=False))
    definitions = (
        explode_resources(parsed_files, "file_path")
        .where("resource_type = 'StructureDefinition'")
        .selectExpr("file_path", f"{_STRUCTURE_DEFINITION.in_entry()} AS members")
        .selectExpr(
            "file_path", f"{_STRUCTURE_DEFINITION.read('members')} AS definition"
        )
        .where("NOT definition.derivation <=> 'constraint'")
        .selectExpr(
            "*", "substring_index(get(definition.snapshot, 0).path, '.', 1) AS defined"
        )
    )
    valueset_codes = (
        extract_valueset_terms(parsed_files)
        .where("in_force")
        .groupBy("valueset_url")
        .agg(
            F.expr("sort_array(collect_set(code)) AS codes"),
            F.expr("any(imports OR excludes OR fault IS NOT NULL) AS partly_listed"),
        )
        .where("partly_listed IS NOT TRUE")
    )
    binding_url = "IF(binding.strength = 'required', substring_index(binding.valueSet, '|', 1), NULL)"
    return (
        get_last_row_per_key(definitions, ["defined"], ["file_path"])
        .selectExpr("inline(definition.snapshot)")
        .where("contains(path, '.')")
        .join(valueset_codes, F.expr(f"valueset_url = {binding_url}"), "left")
        .selectExpr(
            "regexp_extract(path, '(.*)[.]') AS owner",
            "replace(substring_index(path, '.', -1), '[x]') AS name",
            f"{types_expr} AS types",
            "min > 0 AS required",
            "max != '1' AS repeats",
            "codes",
        )
        .distinct()
    )
