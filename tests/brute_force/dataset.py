"""Load a data folder as records: one per subject in the typed tables, and one per patient file."""

import json
from collections import defaultdict
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force.record import PatientRecord
from tests.brute_force.values import tail

TABLE_TYPES = {
    "encounters": "Encounter",
    "observations": "Observation",
    "conditions": "Condition",
    "allergies": "AllergyIntolerance",
    "care_events": None,
    "care_requests": None,
    "coverages": "Coverage",
    "provenances": "Provenance",
}
UNLINKED_TYPES = ("Location", "Medication", "Device", "Provenance")
PATIENT_REFERENCE_FIELDS = {
    "AllergyIntolerance": "patient",
    "Coverage": "beneficiary",
} | dict.fromkeys(
    (
        *("Encounter", "Observation", "Condition", "Procedure", "MedicationDispense"),
        *("DeviceUseStatement", "ServiceRequest", "MedicationRequest", "DeviceRequest"),
    ),
    "subject",
)


def member(value, path, *expected_types):
    """Return the JSON value at a dotted path, or None if it is missing or of an unexpected type."""
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value if type(value) in expected_types else None


def parse_document(text):
    """Parse a document into its root and (depth, full URL, resource) tuples, or None if invalid."""
    try:
        root = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None

    def flatten(resource, depth, url):
        if member(resource, "resourceType", str) == "Bundle":
            for entry in member(resource, "entry", list) or []:
                child = member(entry, "resource", dict)
                yield from flatten(child, depth + 1, member(entry, "fullUrl", str))
        elif member(resource, "resourceType", str) is not None:
            yield depth, url, resource

    return (
        None
        if member(root, "resourceType", str) is None
        else (root, [*flatten(root, 0, None)])
    )


def _read_string(value, path):
    return member(value, path, str)


def _read_number(value, path):
    return member(value, path, int, Decimal)


def _flag(value, path):
    return member(value, path, bool)


def _make_object_reader(**readers):
    def read(value, path):
        obj = member(value, path, dict)
        return (
            None
            if obj is None
            else {name: reader(obj, name) for name, reader in readers.items()}
        )

    return read


def _list(read_item):
    def read(value, path):
        items = member(value, path, list)
        return (
            None
            if items is None
            else [read_item({"item": item}, "item") for item in items]
        )

    return read


def _at(path, reader):
    return lambda value, _: reader(value, path)


_coding = _make_object_reader(
    system=_read_string, version=_read_string, code=_read_string, display=_read_string
)
_concept = _make_object_reader(coding=_list(_coding), text=_read_string)
_period = _make_object_reader(start=_read_string, end=_read_string)
_read_quantity = _make_object_reader(value=_read_number, unit=_read_string)
_EXTENSION_READERS = {
    "url": _read_string,
    "value_string": _at("valueString", _read_string),
    "value_coding": _at("valueCoding", _coding),
}
_CHOICE_READERS = {
    "date_time": ("DateTime", _read_string),
    "period": ("Period", _period),
    "instant": ("Instant", _read_string),
    "timing": ("Timing", _make_object_reader(event=_list(_read_string))),
    "age": ("Age", _read_quantity),
    "range": ("Range", _make_object_reader(low=_read_quantity, high=_read_quantity)),
    "string": ("String", _read_string),
    "boolean": ("Boolean", _flag),
    "quantity": ("Quantity", _read_quantity),
    "concept": ("CodeableConcept", _concept),
    "integer": ("Integer", _read_number),
    "ratio": (
        "Ratio",
        _make_object_reader(numerator=_read_quantity, denominator=_read_quantity),
    ),
}


def resource_to_columns(resource):
    """Map a JSON resource to the columns of the typed tables."""
    resource_type = resource["resourceType"]
    row = {"resource_type": resource_type, "resource_id": _read_string(resource, "id")}

    def extract(reader, **paths):
        row.update({column: reader(resource, path) for column, path in paths.items()})

    def extract_choice(choice, type_names, json_prefix=None):
        for type_name in type_names.split():
            suffix, reader = _CHOICE_READERS[type_name]
            row[f"{choice}_{type_name}"] = reader(
                resource, (json_prefix or choice) + suffix
            )

    temporal_types = "date_time period age range string"
    extract(_read_string, status="status")
    match resource_type:
        case "Patient":
            extract(_read_string, gender="gender", birth_date="birthDate")
            nested_reader = _list(_make_object_reader(**_EXTENSION_READERS))
            extract(
                _list(
                    _make_object_reader(**_EXTENSION_READERS, extension=nested_reader)
                ),
                extensions="extension",
            )
        case "Encounter":
            extract(_list(_concept), encounter_type="type")
            extract(_period, visit_period="period")
            extract(
                _concept, discharge_disposition="hospitalization.dischargeDisposition"
            )
            diagnosis_reader = _make_object_reader(
                reference=_at("condition.reference", _read_string), rank=_read_number
            )
            location_reader = _make_object_reader(
                reference=_at("location.reference", _read_string), period=_period
            )
            extract(_list(diagnosis_reader), diagnoses="diagnosis")
            extract(_list(location_reader), locations="location")
        case "Observation":
            extract(_concept, code="code")
            extract(_read_string, issued="issued")
            extract_choice("effective", "date_time period instant timing")
            extract_choice("value", "quantity concept string boolean integer ratio")
        case "Condition":
            extract(_concept, code="code", clinical_status="clinicalStatus")
            extract(_read_string, recorded_date="recordedDate")
            extract_choice("onset", temporal_types)
            extract_choice("abatement", f"{temporal_types} boolean")
        case "AllergyIntolerance":
            extract(_concept, code="code", clinical_status="clinicalStatus")
            extract(_concept, verification_status="verificationStatus")
            extract_choice("onset", temporal_types)
        case "Procedure":
            extract(_concept, code="code")
            extract_choice("performed", temporal_types)
        case "MedicationDispense":
            extract(_concept, code="medicationCodeableConcept")
            extract(_read_string, performed_date_time="whenHandedOver")
        case "DeviceUseStatement":
            extract(_read_string, device_reference="device.reference")
            extract_choice("performed", "date_time period", json_prefix="timing")
        case "ServiceRequest" | "DeviceRequest":
            extract(
                _concept,
                code=(
                    "code"
                    if resource_type == "ServiceRequest"
                    else "codeCodeableConcept"
                ),
            )
            extract(_read_string, intent="intent", authored_on="authoredOn")
        case "MedicationRequest":
            extract(_concept, code="medicationCodeableConcept")
            extract(_read_string, intent="intent", authored_on="authoredOn")
            extract(_read_string, medication_reference="medicationReference.reference")
            extract(_list(_concept), category="category", reason_code="reasonCode")
            extract(_flag, do_not_perform="doNotPerform")
        case "Coverage":
            extract(_concept, payer_type="type")
            extract(_period, cover_period="period")
        case "Provenance":
            extract(
                _list(lambda value, path: _read_string(value, f"{path}.reference")),
                targets="target",
            )
            extract(_read_string, recorded="recorded")
        case "Location":
            extract(_list(_concept), location_type="type")
            extract(_read_string, parent_reference="partOf.reference")
        case "Medication" | "Device":
            extract(_concept, code="code" if resource_type == "Medication" else "type")
    return row


class Dataset:
    def __init__(self, folder):
        self.folder = folder

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def valueset_entries(self):
        """Return (url, system, code, display, file path) for every code listed in a value set."""
        entries = []
        for file in self.table("valueset_files"):
            for _, _, resource in (parse_document(file["json_text"]) or (None, []))[1]:
                includes = member(resource, "compose.include", list)
                for include in (
                    includes or [] if resource["resourceType"] == "ValueSet" else []
                ):
                    for concept in member(include, "concept", list) or []:
                        system = _read_string(include, "system")
                        code = _read_string(concept, "code")
                        key = _read_string(resource, "url"), system, code
                        if None not in key:
                            entries.append(
                                (
                                    *key,
                                    _read_string(concept, "display"),
                                    file["file_path"],
                                )
                            )
        return entries

    @cached_property
    def valuesets(self):
        codes_by_url = defaultdict(set)
        for url, system, code, _, _ in self.valueset_entries:
            codes_by_url[url].add((system, code))
        return dict(codes_by_url)

    @cached_property
    def subjects(self):
        """Return a record for every subject in the typed tables, with or without a patient row."""
        catalog = defaultdict(list)
        resources = defaultdict(dict)
        for row in self.table("catalog_resources"):
            catalog[row["resource_type"]].append(row)
        for table, resource_type in TABLE_TYPES.items():
            for row in self.table(table):
                row = {
                    "resource_type": resource_type,
                    "table": table,
                    "order": row["resource_id"],
                } | row
                resources[row["subject_key"]][
                    row["resource_type"], row["resource_id"]
                ] = row
        patients = {row["subject_key"]: row for row in self.table("patients")}
        return [
            PatientRecord(
                key,
                patients.get(key),
                [*resources[key].values()],
                self.valuesets,
                catalog,
            )
            for key in {*patients, *resources}
        ]

    @property
    def patients(self):
        return [record for record in self.subjects if record.patient]

    @cached_property
    def files(self):
        return [
            self._read_file(SimpleNamespace(**row))
            for row in self.table("bundle_files")
        ]

    @property
    def charts(self):
        return [file for file in self.files if file.record]

    def _read_file(self, file):
        file.root, file.entries = parse_document(file.json_text) or (None, [])
        patient_positions = [
            i
            for i, entry in enumerate(file.entries)
            if entry[2]["resourceType"] == "Patient"
        ]
        file.patient_count, file.patient_id, file.chart, file.record = (
            len(patient_positions),
            None,
            {},
            None,
        )
        if not patient_positions:
            return file
        _, patient_url, patient = file.entries[patient_positions[0]]
        file.patient_id = _read_string(patient, "id")
        seen = set()
        for position, (_, url, resource) in enumerate(file.entries):
            resource_type = resource["resourceType"]
            resource_id = _read_string(resource, "id")
            patient_ref = (
                _read_string(
                    resource, f"{PATIENT_REFERENCE_FIELDS[resource_type]}.reference"
                )
                if resource_type in PATIENT_REFERENCE_FIELDS
                else None
            )
            is_linked = patient_ref is not None and (
                tail(patient_ref) == file.patient_id or patient_ref == patient_url
            )
            dedup_key = (
                resource_type,
                position if resource_id is None else resource_id,
            )
            if (
                is_linked
                or resource_type in UNLINKED_TYPES
                or position == patient_positions[0]
            ) and dedup_key not in seen:
                seen.add(dedup_key)
                metadata = {"order": position, "full_url": url, "json": resource}
                file.chart[position] = resource_to_columns(resource) | metadata
        rows = list(file.chart.values())
        file.record = PatientRecord(
            file.file_path, file.chart[patient_positions[0]], rows, self.valuesets
        )
        return file
