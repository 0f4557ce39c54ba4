"""FHIR datatypes as Spark types, with the SQL that converts them from and to JSON.

Reading takes two steps. A variant is first cast to the datatype's `json_type`, which has the JSON
member names and leaves the primitives as variants. `read` then checks each primitive's JSON type.
A direct cast would coerce a number or an object to a string instead of returning null.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Container
from typing import NamedTuple


class Datatype(ABC):
    sql_type: str
    json_type: str

    @abstractmethod
    def read(self, json_value: str) -> str:
        """Return SQL that converts a value from `json_type` to `sql_type`."""

    @abstractmethod
    def write(self, value: str) -> str:
        """Return SQL that restores the JSON member names of a `sql_type` value for `to_json`."""

    def in_entry(self, path: str = "") -> str:
        """Return SQL that casts the `entry` variant's resource, or a path in it, to `json_type`."""
        return f"try_variant_get(entry, '$.resource{path}', '{self.json_type}')"

    def write_element(self, value: str) -> str:
        """Like `write`, but for an array element, where a null struct becomes an empty object."""
        return self.write(value)


class Member(NamedTuple):
    name: str
    datatype: Datatype


class Primitive(Datatype):
    json_type = "variant"

    def __init__(self, sql_type: str, type_predicate: str):
        self.sql_type = sql_type
        self.accepted = type_predicate

    def read(self, json_value: str) -> str:
        cast_sql = f"try_cast({json_value} AS {self.sql_type})"
        return f"IF(schema_of_variant({json_value}) {self.accepted}, {cast_sql}, NULL)"

    def write(self, value: str) -> str:
        return value


class ArrayOf(Datatype):
    def __init__(self, element: Datatype):
        self.element = element
        self.sql_type = f"array<{element.sql_type}>"
        self.json_type = f"array<{element.json_type}>"

    def read(self, json_value: str) -> str:
        return f"transform({json_value}, item -> {self.element.read('item')})"

    def write(self, value: str) -> str:
        if isinstance(self.element, Primitive):
            return f"array_compact({value})"
        return f"transform({value}, item -> {self.element.write_element('item')})"


class Struct(Datatype):
    """A JSON object as a struct. A field's JSON name is its own name unless a `Member` is given."""

    def __init__(self, **fields: Member | Datatype):
        self.fields = {
            name: field if isinstance(field, Member) else Member(name, field)
            for name, field in fields.items()
        }
        self.sql_type = _struct_type_ddl(
            {n: m.datatype.sql_type for n, m in self.fields.items()}
        )
        self.json_type = _struct_type_ddl(
            {m.name: m.datatype.json_type for m in self.fields.values()}
        )

    def only(self, field_names: Container[str]) -> Struct:
        return Struct(
            **{
                name: field
                for name, field in self.fields.items()
                if name in field_names
            }
        )

    def read(self, json_value: str) -> str:
        fields = (
            f"'{name}', {field.datatype.read(f'{json_value}.{field.name}')}"
            for name, field in self.fields.items()
        )
        return f"IF({json_value} IS NULL, NULL, named_struct({', '.join(fields)}))"

    def write(self, value: str) -> str:
        return f"IF({value} IS NULL, NULL, {self.write_element(value)})"

    def write_element(self, value: str) -> str:
        return f"named_struct({self.write_members(f'{value}.')})"

    def write_members(self, prefix: str = "") -> str:
        """Return the JSON member names and values as SQL arguments for `named_struct`."""
        return ", ".join(
            f"'{field.name}', {field.datatype.write(prefix + name)}"
            for name, field in self.fields.items()
        )


class UnwrappedMember(Datatype):
    """A JSON object unwrapped to the value of one of its members."""

    def __init__(self, name: str, inner_type: Datatype):
        self.name = name
        self.inner = inner_type
        self.sql_type = inner_type.sql_type
        self.json_type = _struct_type_ddl({name: inner_type.json_type})

    def read(self, json_value: str) -> str:
        return self.inner.read(f"{json_value}.{self.name}")

    def write(self, value: str) -> str:
        return f"IF({value} IS NULL, NULL, {self.write_element(value)})"

    def write_element(self, value: str) -> str:
        return f"named_struct('{self.name}', {self.inner.write(value)})"


def _struct_type_ddl(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in fields.items())}>"


STRING = Primitive("string", "= 'STRING'")
BOOLEAN = Primitive("boolean", "= 'BOOLEAN'")
INTEGER = Primitive("int", "= 'BIGINT'")
DECIMAL = Primitive("decimal(28,8)", "NOT IN ('STRING', 'BOOLEAN')")

# Times are stored as strings, since a timestamp would lose their precision and offset.
TIME = STRING
PERIOD = Struct(start=TIME, end=TIME)
TIMING = Struct(event=ArrayOf(TIME))
QUANTITY = Struct(value=DECIMAL, unit=STRING)
RANGE = Struct(low=QUANTITY, high=QUANTITY)
RATIO = Struct(numerator=QUANTITY, denominator=QUANTITY)
SAMPLED_DATA = Struct(data=STRING)
CODING = Struct(system=STRING, version=STRING, code=STRING, display=STRING)
CONCEPT = Struct(coding=ArrayOf(CODING), text=STRING)
REFERENCE = UnwrappedMember("reference", STRING)

_EXTENSION_FIELDS = {
    "url": STRING,
    "value_string": Member("valueString", STRING),
    "value_coding": Member("valueCoding", CODING),
}
EXTENSION = Struct(**_EXTENSION_FIELDS, extension=ArrayOf(Struct(**_EXTENSION_FIELDS)))
