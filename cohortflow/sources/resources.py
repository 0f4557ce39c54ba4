"""Map the supported FHIR R4 resource types and their members to tables and columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortflow.functions.concepts import Concept, ConceptList
from cohortflow.sources.datatypes import (
    BOOLEAN,
    CONCEPT,
    EXTENSION,
    INTEGER,
    PERIOD,
    QUANTITY,
    RANGE,
    RATIO,
    REFERENCE,
    SAMPLED_DATA,
    STRING,
    TIME,
    TIMING,
    Datatype,
    UnwrappedMember,
    ArrayOf,
    Member,
    Struct,
)


@dataclass(frozen=True)
class ResourceType:
    table: str
    columns: Struct
    # The member that references the patient, and the concept matched against value sets.
    patient_link: str | None = "subject"
    main_concept: Concept | None = Concept("code")


# Maps the column suffix of a FHIR choice type to its member suffix and datatype.
_CHOICE_TYPES = {
    "date_time": Member("DateTime", TIME),
    "period": Member("Period", PERIOD),
    "instant": Member("Instant", TIME),
    "timing": Member("Timing", TIMING),
    "age": Member("Age", QUANTITY),
    "range": Member("Range", RANGE),
    "string": Member("String", STRING),
    "boolean": Member("Boolean", BOOLEAN),
    "quantity": Member("Quantity", QUANTITY),
    "concept": Member("CodeableConcept", CONCEPT),
    "integer": Member("Integer", INTEGER),
    "ratio": Member("Ratio", RATIO),
    "sampled_data": Member("SampledData", SAMPLED_DATA),
    "time": Member("Time", STRING),
}
_CLINICAL_EVENT_FORMS = "date_time period age range string"


def _build_choice_columns(
    prefix: str, type_names: str, member: str | None = None
) -> dict[str, Member]:
    choice_types = {
        type_name: _CHOICE_TYPES[type_name] for type_name in type_names.split()
    }
    return {
        f"{prefix}_{type_name}": Member((member or prefix) + suffix, datatype)
        for type_name, (suffix, datatype) in choice_types.items()
    }


_REQUEST_COLUMNS = {
    "status": STRING,
    "intent": STRING,
    "reason_code": Member("reasonCode", ArrayOf(CONCEPT)),
    "authored_on": Member("authoredOn", TIME),
}
_ORDER_COLUMNS = {
    **_REQUEST_COLUMNS,
    "category": ArrayOf(CONCEPT),
    "do_not_perform": Member("doNotPerform", BOOLEAN),
}
_DIAGNOSIS = Struct(reference=Member("condition", REFERENCE), rank=INTEGER)
_ENCOUNTER_LOCATION = Struct(reference=Member("location", REFERENCE), period=PERIOD)

RESOURCE_TYPES = {
    "Patient": ResourceType(
        "patients",
        Struct(
            gender=STRING,
            birth_date=Member("birthDate", TIME),
            extensions=Member("extension", ArrayOf(EXTENSION)),
        ),
        patient_link=None,
        main_concept=None,
    ),
    "Encounter": ResourceType(
        "encounters",
        Struct(
            status=STRING,
            encounter_type=Member("type", ArrayOf(CONCEPT)),
            visit_period=Member("period", PERIOD),
            discharge_disposition=Member(
                "hospitalization", UnwrappedMember("dischargeDisposition", CONCEPT)
            ),
            diagnoses=Member("diagnosis", ArrayOf(_DIAGNOSIS)),
            locations=Member("location", ArrayOf(_ENCOUNTER_LOCATION)),
        ),
        main_concept=ConceptList("encounter_type"),
    ),
    "Observation": ResourceType(
        "observations",
        Struct(
            status=STRING,
            code=CONCEPT,
            **_build_choice_columns("effective", "date_time period instant timing"),
            issued=TIME,
            **_build_choice_columns(
                "value", "quantity concept string boolean integer range ratio"
            ),
            **_build_choice_columns("value", "sampled_data time date_time period"),
        ),
    ),
    "Condition": ResourceType(
        "conditions",
        Struct(
            code=CONCEPT,
            clinical_status=Member("clinicalStatus", CONCEPT),
            **_build_choice_columns("onset", _CLINICAL_EVENT_FORMS),
            **_build_choice_columns("abatement", f"{_CLINICAL_EVENT_FORMS} boolean"),
            recorded_date=Member("recordedDate", TIME),
        ),
    ),
    "AllergyIntolerance": ResourceType(
        "allergies",
        Struct(
            code=CONCEPT,
            clinical_status=Member("clinicalStatus", CONCEPT),
            verification_status=Member("verificationStatus", CONCEPT),
            **_build_choice_columns("onset", _CLINICAL_EVENT_FORMS),
        ),
        patient_link="patient",
    ),
    "Procedure": ResourceType(
        "care_events",
        Struct(
            status=STRING,
            code=CONCEPT,
            **_build_choice_columns("performed", _CLINICAL_EVENT_FORMS),
        ),
    ),
    "MedicationDispense": ResourceType(
        "care_events",
        Struct(
            status=STRING,
            code=Member("medicationCodeableConcept", CONCEPT),
            performed_date_time=Member("whenHandedOver", TIME),
        ),
    ),
    "DeviceUseStatement": ResourceType(
        "care_events",
        Struct(
            status=STRING,
            device_reference=Member("device", REFERENCE),
            **_build_choice_columns("performed", "date_time period", member="timing"),
        ),
        main_concept=None,
    ),
    "ServiceRequest": ResourceType(
        "care_requests", Struct(code=CONCEPT, **_ORDER_COLUMNS)
    ),
    "MedicationRequest": ResourceType(
        "care_requests",
        Struct(
            code=Member("medicationCodeableConcept", CONCEPT),
            medication_reference=Member("medicationReference", REFERENCE),
            **_ORDER_COLUMNS,
        ),
    ),
    "DeviceRequest": ResourceType(
        "care_requests",
        Struct(code=Member("codeCodeableConcept", CONCEPT), **_REQUEST_COLUMNS),
    ),
    "Coverage": ResourceType(
        "coverages",
        Struct(
            payer_type=Member("type", CONCEPT), cover_period=Member("period", PERIOD)
        ),
        patient_link="beneficiary",
        main_concept=Concept("payer_type"),
    ),
    "Provenance": ResourceType(
        "provenances",
        Struct(targets=Member("target", ArrayOf(REFERENCE)), recorded=TIME),
        patient_link=None,
        main_concept=None,
    ),
    "Location": ResourceType(
        "catalog_resources",
        Struct(
            location_type=Member("type", ArrayOf(CONCEPT)),
            parent_reference=Member("partOf", REFERENCE),
        ),
        patient_link=None,
        main_concept=ConceptList("location_type"),
    ),
    "Medication": ResourceType(
        "catalog_resources", Struct(code=CONCEPT), patient_link=None
    ),
    "Device": ResourceType(
        "catalog_resources", Struct(code=Member("type", CONCEPT)), patient_link=None
    ),
}

CODED_TABLES = (
    "encounters",
    "observations",
    "conditions",
    "allergies",
    "care_events",
    "care_requests",
    "coverages",
)
RESOURCE_TABLES = (*CODED_TABLES, "provenances")


def get_resource_types(table: str) -> list[str]:
    return [
        name for name, definition in RESOURCE_TYPES.items() if definition.table == table
    ]


def get_main_concept(table: str) -> Concept | None:
    return RESOURCE_TYPES[get_resource_types(table)[0]].main_concept


def get_column_types(resource_types: Iterable[str]) -> dict[str, Datatype]:
    """Map each clinical column of the given resource types to its datatype.

    Columns with the same name have the same datatype in every resource type.
    """
    return {
        column: member.datatype
        for name in resource_types
        for column, member in RESOURCE_TYPES[name].columns.fields.items()
    }


def with_typed_columns(
    resources: DataFrame, resource_types: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add clinical columns of the given types, read from `entry` according to `resource_type`.

    Each resource is cast once, to its own type's schema. Columns of other types and members of
    the wrong JSON type are null.
    """
    schemas = {
        name: RESOURCE_TYPES[name].columns.only(columns) for name in resource_types
    }
    datatypes = get_column_types(resource_types)
    input_columns = resources.columns

    def build_column_sql(column: str) -> str:
        matching_types = (
            name for name, schema in schemas.items() if column in schema.fields
        )
        source_fields = (
            f"_{name}.{schemas[name].fields[column].name}" for name in matching_types
        )
        return f"coalesce({', '.join(source_fields)}) AS {column}"

    casts = (
        f"IF(resource_type = '{name}', {schema.in_entry()}, NULL) AS _{name}"
        for name, schema in schemas.items()
    )
    extracted = resources.selectExpr(*input_columns, *casts).selectExpr(
        *input_columns, *map(build_column_sql, columns)
    )
    return extracted.selectExpr(
        *input_columns, *(f"{datatypes[c].read(c)} AS {c}" for c in columns)
    )


def resource_json(table: str, patient_id: str) -> str:
    """Build SQL that serializes a row as a JSON resource referencing `patient_id`, omitting nulls."""

    def build_json_sql(definition: ResourceType) -> str:
        members = ["'resourceType', resource_type, 'id', resource_id"]
        if definition.patient_link:
            reference_sql = REFERENCE.write_element(f"concat('Patient/', {patient_id})")
            members.append(f"'{definition.patient_link}', {reference_sql}")
        members.append(definition.columns.write_members())
        return f"to_json(named_struct({', '.join(members)}), map('ignoreNullFields', 'true'))"

    default_type, *other_types = get_resource_types(table)
    json_sql = build_json_sql(RESOURCE_TYPES[default_type])
    for name in other_types:
        json_sql = f"IF(resource_type = '{name}', {build_json_sql(RESOURCE_TYPES[name])}, {json_sql})"
    return json_sql
