"""Generate a small edge-case test dataset. All data, including the corrupt files, is synthetic.

Timestamps cluster around a few boundary dates at half-hour intervals, so that ties, adjacent
periods and transfers are common. The data is skewed: subject 0 has a third of all rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.values import CODE_SYSTEM_PREFIX, VALUESET_PREFIX

VALUESETS_BY_RESOURCE_TYPE = {
    "Encounter": """office-visit wellness-visit preventive-established preventive-initial home-care
        inpatient inpatient inpatient non-elective-inpatient non-elective-inpatient
        non-elective-inpatient non-elective-inpatient
        ed-visit ed-visit ed-visit observation-services
        observation-services acute-inpatient residential-care nursing-facility nonacute-inpatient
        observation-care ed-care outpatient frailty-encounter""",
    "Observation": """pap-test pap-test hpv-test ldl ldl frailty-symptom glucose
        systolic-pressure body-weight""",
    "Condition": """ischemic-stroke ischemic-stroke hemorrhagic-stroke advanced-illness
        frailty-diagnosis""",
    "Care": "hysterectomy hospice-care comfort-measures comfort-measures other-care other-care",
    "Discharge": "acute-transfer left-against-advice expired home-hospice facility-hospice",
    "Drug": "statin statin dementia-medication",
    "Reason": "medical-reason patient-refusal",
    "Allergen": "statin-allergen",
    "Device": "frailty-device",
    "Payer": "payer",
    "Place": "icu",
}
BOUNDARY_DATES = [datetime(year, 1, 1) for year in (2015, 2017, 2018, 2019, 2020)]
BOUNDARY_DATES += [datetime(2016, 2, 29), datetime(2018, 7, 1), datetime(2019, 7, 1)]
HOTSPOT_DATES = [datetime(2019, 3, 31), datetime(2019, 4, 30), datetime(2019, 12, 31)]
INVALID_TIMES = [
    *(
        "",
        "unknown",
        "2019-02-30",
        "2019-13",
        "20190304",
        " 2019-03-04",
        "2019-03-04\n",
        "0000",
    ),
    *(
        "2019-03-04 09:00:00",
        "2019-03-04T09:00",
        "2019-03-04T24:00:00",
        "2019-03-04T09:00:60Z",
    ),
    *(
        "2019-03-04T09:00:00+14:01",
        "2019-03-04T09:00:00.",
        "2019-3-4",
        "2019-03-04Z",
        "٢٠١٩",
    ),
]
BIRTH_DATES = [
    *(
        "1954-01-01",
        "1954-01-02",
        "1996-01-01",
        "1996-01-02",
        "1996",
        "1980",
        "1988-02-29",
    ),
    *(
        "1938-01-01",
        "1938-01-02",
        "1953",
        "1950-06",
        "2001-04-01",
        "1989-03-31T23:30:00-05:00",
    ),
    *(
        "1975-08-31",
        "1970-01-31",
        "1965-05-17",
        "1984-12-31",
        "2020-05-05",
        "n/a",
        None,
    ),
]
CLINICAL_EVENT_FORMS = ("date_time", "date_time", "period", "age", "range", "string")
COLUMN_TO_JSON_FIELD = {
    "resource_id": "id",
    "resource_type": "resourceType",
    "encounter_type": "type",
    "payer_type": "type",
    "location_type": "type",
    "visit_period": "period",
    "cover_period": "period",
    "extensions": "extension",
    "value_concept": "valueCodeableConcept",
    ("MedicationRequest", "code"): "medicationCodeableConcept",
    ("MedicationDispense", "code"): "medicationCodeableConcept",
    ("MedicationDispense", "performed_date_time"): "whenHandedOver",
    ("DeviceRequest", "code"): "codeCodeableConcept",
    ("DeviceUseStatement", "performed_date_time"): "timingDateTime",
    ("DeviceUseStatement", "performed_period"): "timingPeriod",
    ("Device", "code"): "type",
}


def write_edge_case_data(output_dir, schemas_from, seed=7):
    """Write every table to `output_dir`, using the schemas of the tables in `schemas_from`."""
    for table, rows in EdgeCaseGenerator(seed).tables().items():
        schema = pq.read_schema(f"{schemas_from}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{table}.parquet"
        )


class EdgeCaseGenerator(random.Random):
    def tables(self, num_subjects=150, num_files=90):
        tables = {
            "valueset_files": self.valueset_files(),
            "catalog_resources": self.catalog(),
        }
        tables["patients"] = [
            self.stored(key, self.patient(num_subjects))
            for key in range(num_subjects - 5)
        ]
        for key in range(num_subjects):
            for table, rows in self.record(
                size=num_subjects // 2 if key == 0 else 1
            ).items():
                for row in (self.stored(key, row) for row in rows):
                    tables.setdefault(table, []).extend(
                        [row] * self.choice([1, 1, 1, 1, 2, 3])
                    )
        tables["bundle_files"] = [self.file(index) for index in range(num_files)]
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def mostly(self, common_value, *rare_values):
        return (
            common_value if self.random() < 0.88 else self.choice(rare_values or [None])
        )

    def some(self, factory, most=3):
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.randint(1, most))], None, []
        )

    def stored(self, subject_key, row):
        last_updated = datetime(2020, 1, 1, tzinfo=UTC) + timedelta(
            days=self.choice([-900, -400, -9, -1, 0, 40])
        )
        return {"subject_key": subject_key, "last_updated": last_updated} | row

    def instant(self):
        base = self.choice(HOTSPOT_DATES if self.random() < 0.7 else BOUNDARY_DATES)
        jitter = timedelta(milliseconds=self.choice([0, 0, 0, 0, -1, -1, 1, -2]))
        return (
            base
            + timedelta(minutes=30 * self.choice([*range(-4, 5), -48, 48, 96]))
            + jitter
        )

    def time(self, instant=None):
        instant = instant or self.instant()
        zone, offset_minutes = self.choice(
            [("Z", 0), ("", 0), ("-05:00", -300), ("+14:00", 840), ("+05:30", 330)]
        )
        local = (instant + timedelta(minutes=offset_minutes)).isoformat(
            timespec="milliseconds"
        )
        timestamp = (
            local.removesuffix(".000") + zone
            if self.random() < 0.8
            else f"{local}987{zone}"
        )
        return self.mostly(
            timestamp,
            local[:10],
            local[:10],
            local[:7],
            local[:4],
            None,
            self.choice(INVALID_TIMES),
        )

    def period(self):
        start = self.instant()
        hours = self.choice([0, 0.5, 0.5, 1, 1, 2, 3, 24, 50, 24 * 120, 24 * 121, -1])
        return self.mostly(
            {
                "start": self.time(start),
                "end": self.time(start + timedelta(hours=hours)),
            }
        )

    def age(self):
        value = self.mostly(
            self.choice(["0", "1", "30", "30.9", "400"]), "-1", "9000", "1e15", None
        )
        unit = self.mostly(
            self.choice(["a", "years", "mo", "month", "wk", "days"]), "yrs", "A", None
        )
        return {"value": value and Decimal(value), "unit": unit}

    def choose(self, prefix, forms):
        factories = {
            "date_time": self.time,
            "instant": self.time,
            "period": self.period,
            "age": self.age,
            "range": lambda: {
                "low": self.mostly(self.age()),
                "high": self.mostly(self.age()),
            },
            "timing": lambda: {"event": [self.time()]},
            "string": lambda: self.choice(["", "2019-03-04", "as a child"]),
            "boolean": lambda: self.random() < 0.5,
            "concept": lambda: self.concept("Reason"),
            "quantity": lambda: {
                "value": self.mostly(
                    Decimal(self.choice(["50", "60", "69.9", "70", "1e19"]))
                ),
                "unit": self.mostly("mg/dL", "mg/dl", None),
            },
        }
        selected_forms = self.choices(forms, k=self.mostly(1, 0, 2, 2))
        return {f"{prefix}_{form}": factories[form]() for form in selected_forms}

    def coded(self, system, *codes):
        def make_coding():
            code = self.choice(codes)
            other_system = "clinical" if system == "clinical-ext" else "clinical-ext"
            return {
                "system": self.mostly(
                    CODE_SYSTEM_PREFIX + system, CODE_SYSTEM_PREFIX + other_system, None
                ),
                "code": self.mostly(code, code.swapcase(), f" {code}", "L1", None),
                "display": self.choice([None, None, "Made up"]),
            }

        concept = {"coding": [make_coding() for _ in range(self.choice([1, 1, 2, 3]))]}
        return self.mostly(
            concept,
            None,
            {"text": "only text"},
            {"coding": [None, None, make_coding()]},
        )

    def concept(self, group):
        valueset_name = self.choice(VALUESETS_BY_RESOURCE_TYPE[group].split())
        return self.coded("clinical", *self.codes_of(valueset_name))

    def codes_of(self, valueset_name):
        return [f"{valueset_name}-1", f"{valueset_name}'s \\ ${{2}}"]

    def reference(self, resource_type, target_id):
        edge_cases = [
            f"https://x.example/{resource_type}/{target_id}",
            f"{resource_type}/{target_id}/_history/2",
            f"{resource_type}/1{target_id}",
        ]
        return self.mostly(
            f"{resource_type}/{target_id}",
            *edge_cases,
            f"urn:uuid:{resource_type}-{target_id}",
            str(target_id),
            None,
        )

    def patient(self, num_subjects):
        def make_category():
            coding = {
                "code": self.choice(["R1", "R2", "r,3", None]),
                "display": self.mostly("Made up"),
            }
            url = self.choice(["ombCategory", "detailed", "text", "Detailed"])
            return {
                "url": url,
                "value_coding": self.mostly(coding),
                "value_string": self.mostly("x"),
            }

        def make_extension():
            names = [
                "core/race",
                "core/ethnicity",
                "quality/care-program",
                "base/birth-place",
            ]
            url = "http://profiles.example/" + self.mostly(
                self.choice(names), "base/care-program"
            )
            return {
                "url": url,
                "value_string": self.mostly("y"),
                "extension": self.some(make_category),
            }

        return {
            "gender": self.mostly("female", "male", "Female", None),
            "birth_date": self.choice(BIRTH_DATES),
            "extensions": self.some(make_extension, most=4),
            "replaced_by": (
                self.randrange(num_subjects) if self.random() < 0.6 else None
            ),
        }

    def encounter(self, num_conditions):
        def make_diagnosis():
            condition_ref = self.reference("Condition", self.randrange(num_conditions))
            return {
                "reference": condition_ref,
                "rank": self.choice([1, 1, 1, 1, 2, None]),
            }

        def make_location():
            period = self.choice([visit_period, visit_period, self.period()])
            return {
                "reference": self.reference("Location", self.randrange(45)),
                "period": period,
            }

        visit_period = self.period()
        hospice_discharge = self.coded("clinical-ext", "K7002", "K7003")
        return {
            "status": self.mostly("finished", "planned", "Finished", None),
            "encounter_type": self.some(lambda: self.concept("Encounter")),
            "visit_period": visit_period,
            "discharge_disposition": self.mostly(
                None, self.concept("Discharge"), hospice_discharge
            ),
            "diagnoses": self.some(make_diagnosis, most=self.choice([1, 1, 3])),
            "locations": self.some(make_location),
        }

    def observation(self):
        return {
            "status": self.mostly(
                "final", "amended", "corrected", "preliminary", "cancelled", None
            ),
            "code": self.concept("Observation"),
            "issued": self.time(),
            **self.choose(
                "effective",
                ["date_time"] * 4 + ["period", "period", "instant", "timing"],
            ),
            **self.choose("value", ["quantity"] * 5 + ["concept", "string", "boolean"]),
        }

    def condition(self):
        return {
            "code": self.mostly(
                self.concept("Condition"), self.coded("clinical-ext", "K7001")
            ),
            "clinical_status": self.coded("condition-clinical", "active", "resolved"),
            "recorded_date": self.time(),
            **self.choose("onset", CLINICAL_EVENT_FORMS),
            **self.choose("abatement", [*CLINICAL_EVENT_FORMS, "boolean"]),
        }

    def allergy(self):
        return {
            "code": self.concept("Allergen"),
            "clinical_status": self.choice(
                [None, self.coded("allergy-clinical", "active", "inactive")]
            ),
            "verification_status": self.coded(
                "allergy-verification", "confirmed", "unconfirmed", "no"
            ),
            **self.choose("onset", CLINICAL_EVENT_FORMS),
        }

    def care_event(self):
        resource_type = self.choice(
            ["Procedure", "Procedure", "MedicationDispense", "DeviceUseStatement"]
        )
        row = {
            "resource_type": resource_type,
            "status": self.mostly("completed", "not-done", None),
        }
        if resource_type == "Procedure":
            return (
                row
                | {"code": self.concept("Care")}
                | self.choose("performed", CLINICAL_EVENT_FORMS)
            )
        if resource_type == "MedicationDispense":
            return row | {
                "code": self.concept("Drug"),
                "performed_date_time": self.time(),
            }
        device_ref = self.reference("Device", self.randrange(7))
        return (
            row
            | {"device_reference": device_ref}
            | self.choose("performed", ["date_time", "period"])
        )

    def care_request(self):
        resource_type = self.choice(
            [
                "ServiceRequest",
                "MedicationRequest",
                "MedicationRequest",
                "DeviceRequest",
            ]
        )
        row = {
            "resource_type": resource_type,
            "status": self.mostly(
                self.choice(["active", "completed"]), "stopped", None
            ),
            "intent": self.mostly("order", "plan", None),
            "authored_on": self.time(),
        }
        if resource_type != "MedicationRequest":
            return row | {
                "code": self.concept(
                    "Care" if resource_type == "ServiceRequest" else "Device"
                )
            }
        return row | {
            "code": self.mostly(self.concept("Drug")),
            "medication_reference": self.reference("Medication", self.randrange(7)),
            "category": self.some(
                lambda: self.coded("request-category", "community", "discharge")
            ),
            "do_not_perform": self.choice([True, False, None]),
            "reason_code": self.some(lambda: self.concept("Reason")),
        }

    def record(self, size):
        def make_coverage():
            period = self.choice(
                [None, {"start": "2019"}, {"start": "2019", "end": "junk"}]
            )
            return {"payer_type": self.concept("Payer"), "cover_period": period}

        def make_provenance():
            targets = self.some(
                lambda: self.reference("Encounter", self.randrange(10 * size))
            )
            return {"targets": targets, "recorded": self.time()}

        table_specs = {
            "encounters": ("Encounter", 14, lambda: self.encounter(3 * size)),
            "observations": ("Observation", 12, self.observation),
            "conditions": ("Condition", 3, self.condition),
            "allergies": ("AllergyIntolerance", 1, self.allergy),
            "care_events": (None, 3, self.care_event),
            "care_requests": (None, 4, self.care_request),
            "coverages": ("Coverage", 3, make_coverage),
            "provenances": ("Provenance", 3, make_provenance),
        }
        return {
            table: [
                {"resource_type": resource_type, "resource_id": str(n)} | factory()
                for n in range(count * size)
            ]
            for table, (resource_type, count, factory) in table_specs.items()
        }

    def catalog(self):
        """Generate the shared Location, Medication and Device rows.

        Locations 0 to 29 form one long parent chain, 30 to 35 lead into cycles, and 36 to 39
        lead to a missing parent.
        """
        parent_overrides = {0: None, 30: 32, 34: 34, 36: 99}
        locations = [
            {
                "resource_type": "Location",
                "resource_id": str(n),
                "location_type": self.choice([None, [self.concept("Place")]]),
                "parent_reference": (
                    None if n == 0 else f"Location/{parent_overrides.get(n, n - 1)}"
                ),
            }
            for n in range(40)
        ]
        return locations + [
            {
                "resource_type": resource_type,
                "resource_id": str(n),
                "code": self.concept(group),
            }
            for resource_type, group in (("Medication", "Drug"), ("Device", "Device"))
            for n in range(6)
        ]

    def valueset_files(self):
        def make_valueset(name, codes):
            concepts = [
                {"code": code, "display": self.choice(["b", "a", None])}
                for code in codes
            ]
            invalid_concepts = [{"code": 7}, {}, "text"]
            includes = [
                {
                    "system": CODE_SYSTEM_PREFIX + "clinical",
                    "concept": concepts + invalid_concepts,
                },
                {"concept": concepts},
            ]
            return {
                "resourceType": "ValueSet",
                "url": VALUESET_PREFIX + name,
                "compose": {"include": includes},
            }

        names = sorted(
            {
                name
                for group in VALUESETS_BY_RESOURCE_TYPE.values()
                for name in group.split()
            }
        )
        documents = [make_valueset(name, self.codes_of(name)[:1]) for name in names]
        documents.append(
            self.nested(
                [{"resource": make_valueset(n, self.codes_of(n))} for n in names]
            )
        )
        documents.append(make_valueset("nameless", ["L1"]) | {"url": None})
        documents.append(
            make_valueset("foreign", ["L1"]) | {"resourceType": "CodeSystem"}
        )
        texts = [*map(json.dumps, documents), json.dumps(documents[0])[:50]]
        return [
            {"file_path": f"sets/{n}.json", "json_text": text}
            for n, text in enumerate(texts)
        ]

    def nested(self, entries):
        for _ in range(self.choice([0, 0, 1, 3, 20])):
            start = self.randint(0, min(len(entries), 3))
            end = self.randint(start, len(entries))
            entries[start:end] = [
                {"resource": {"resourceType": "Bundle", "entry": entries[start:end]}}
            ]
        return {"resourceType": "Bundle", "entry": entries}

    def as_json(self, row):
        resource_type = row["resource_type"]

        def to_json_value(value):
            if isinstance(value, dict):
                return {
                    to_json_key(k): to_json_value(v)
                    for k, v in value.items()
                    if v is not None
                }
            if isinstance(value, list):
                return [to_json_value(item) for item in value]
            return float(value) if isinstance(value, Decimal) else value

        def to_json_key(column):
            first, *rest = column.split("_")
            return COLUMN_TO_JSON_FIELD.get(
                column, first + "".join(map(str.title, rest))
            )

        def nest_references(items, field):
            return [
                item and item | {field: {"reference": item.pop("reference", None)}}
                for item in items
            ]

        resource = to_json_value(
            {
                COLUMN_TO_JSON_FIELD.get((resource_type, column), column): v
                for column, v in row.items()
            }
        )
        field_transforms = {
            "diagnoses": lambda items: {
                "diagnosis": nest_references(items, "condition")
            },
            "locations": lambda items: {"location": nest_references(items, "location")},
            "dischargeDisposition": lambda concept: {
                "hospitalization": {"dischargeDisposition": concept}
            },
            "deviceReference": lambda ref: {"device": {"reference": ref}},
            "medicationReference": lambda ref: {
                "medicationReference": {"reference": ref}
            },
            "parentReference": lambda ref: {"partOf": {"reference": ref}},
            "targets": lambda refs: {"target": [{"reference": ref} for ref in refs]},
        }
        for field, transform in field_transforms.items():
            if field in resource:
                resource |= transform(resource.pop(field))
        return resource

    def entry(self, row, patient_id):
        resource = self.as_json(row)
        resource_type = resource["resourceType"]
        patient_field = {
            "AllergyIntolerance": "patient",
            "Coverage": "beneficiary",
        }.get(resource_type, "subject")
        if resource_type not in (
            "Patient",
            "Location",
            "Medication",
            "Device",
            "Provenance",
        ):
            resource[patient_field] = {
                "reference": self.reference("Patient", patient_id)
            }
        if resource_type == "Observation" and self.random() < 0.1:
            resource = {k: v for k, v in resource.items() if not k.startswith("value")}
            resource |= self.choice(
                [{"valueInteger": 0}, {"valueRatio": {}}, {"valueString": None}]
            )
        if self.random() < 0.12:
            resource[self.choice(sorted(resource))] = self.choice(
                [7, True, "text", ["list"], {}, None]
            )
        if self.random() < 0.06:
            resource.pop("id")
        url = f"urn:uuid:{resource_type}-{row['resource_id']}"
        return {"resource": resource} | self.mostly(
            {"fullUrl": url}, {}, {"fullUrl": f"{resource_type}/1"}
        )

    def file(self, index):
        patient_id = f"p{self.randrange(25)}"
        patients = [
            {"resource_type": "Patient", "resource_id": resource_id} | self.patient(1)
            for resource_id in self.mostly(
                [patient_id], [], [patient_id, "other"], [patient_id] * 2
            )
        ]
        rows = [row for table in self.record(size=1).values() for row in table]
        rows += patients + self.sample(rows, 3) + self.catalog()[36:]
        self.shuffle(rows)
        entries = [self.entry(row, patient_id) for row in rows] + [
            {},
            None,
            {"resource": "text"},
        ]
        text = json.dumps(self.nested(entries), indent=self.choice([None, 1]))
        edge_cases = [
            *(
                "",
                " ",
                "null",
                "<Bundle/>",
                text[:-1],
                f"[{text}]",
                f"{text} trailing",
                text + text,
            ),
            *(
                '{"resourceType": 5}',
                '{"resourceType": "Bundle"}',
                '{"resourceType": "Patient"}',
            ),
            '{"resourceType": "Bundle", "entry": {"resource": {"resourceType": "Patient"}}}',
            text.replace("Bundle", "\\u0042undle").replace("/", "\\/"),
        ]
        return {
            "file_path": f"inbox/{index}.json",
            "sender": self.choice(["north", "North", "south"]),
            "modified_at": datetime(2021, 3, self.randint(1, 4), 23, 30, tzinfo=UTC),
            "json_text": edge_cases[index] if index < len(edge_cases) else text,
        }
