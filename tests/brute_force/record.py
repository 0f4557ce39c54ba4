"""A single subject's record, with plain-Python implementations of the measure criteria."""

from collections import defaultdict
from datetime import date
from types import SimpleNamespace

from tests.brute_force.values import (
    DAY_MS,
    HOUR_MS,
    CODE_SYSTEM_PREFIX,
    VALUESET_PREFIX,
    MeasurementPeriod,
    Period,
    is_age_in_range,
    all_of,
    any_of,
    calendar_year,
    resolve_choice,
    codings,
    entries,
    get_first_coding,
    has,
    parse_interval,
    parse_period,
    parse_time,
    tail,
)

YEAR_2019 = calendar_year(2019)
PROFILE_URL_PREFIX = "http://profiles.example/"
OUTPATIENT_VALUESETS = (
    "office-visit wellness-visit preventive-established preventive-initial home-care"
)
DISCHARGE_EXCLUSION_VALUESETS = (
    "acute-transfer left-against-advice expired home-hospice facility-hospice"
)


def visit(encounter):
    return parse_period(encounter.get("visit_period"))


def merge_periods(periods, measurement_period):
    """Clip periods to the measurement period and merge those that overlap or are adjacent.

    Return a (start, end, period count) tuple for each merged period.
    """
    clipped = [
        (
            max(p.start.lo, measurement_period.start),
            min(p.end.hi, measurement_period.end),
        )
        for p in periods
        if measurement_period.overlaps(p)
    ]
    merged = []
    for start, end in sorted(clipped):
        if merged and start <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2] + 1)
        else:
            merged.append((start, end, 1))
    return merged


class PatientRecord:
    """A subject's resources, as dicts of table columns, `resource_type` and tie-breaker `order`."""

    def __init__(self, key, patient, resources, valuesets, catalog=None):
        self.key = key
        self.patient = patient
        self.resources = resources
        self.valuesets = valuesets
        self.birth = parse_time((patient or {}).get("birth_date"))
        self.by_type = defaultdict(list, catalog or {})
        for resource in resources:
            self.by_type[resource["resource_type"]].append(resource)

    def in_set(self, concept, valueset_names):
        pairs = set(codings(concept))
        return any(
            pairs & self.valuesets[VALUESET_PREFIX + name]
            for name in valueset_names.split()
        )

    def find(self, resource_type, valueset_names=None, **filters):
        def get_concept(resource):
            keys = ("encounter_type", "payer_type", "location_type", "code")
            return next((resource[key] for key in keys if resource.get(key)), None)

        return [
            resource
            for resource in self.by_type[resource_type]
            if (
                valueset_names is None
                or self.in_set(get_concept(resource), valueset_names)
            )
            and all(
                resource.get(column) in allowed.split()
                for column, allowed in filters.items()
            )
        ]

    def named(self, resource_type, reference):
        for target in self.by_type[resource_type] if reference is not None else []:
            if (
                target["resource_id"] == tail(reference)
                or target.get("full_url") == reference
            ):
                return target
        return None

    def interval(self, resource, choice):
        return parse_interval(resource, choice, self.birth)

    def qualifying_visits(self, measurement_period=YEAR_2019):
        return [
            e
            for e in self.find("Encounter", OUTPATIENT_VALUESETS, status="finished")
            if visit(e)
            and measurement_period.has_day(visit(e).start)
            and measurement_period.has_day(visit(e).end)
        ]

    def to_hospice(self):
        hospice_codes = [
            (CODE_SYSTEM_PREFIX + "clinical-ext", code) for code in ("K7002", "K7003")
        ]
        stays = self.find("Encounter", "inpatient", status="finished")
        return [
            e
            for e in stays
            if get_first_coding(e.get("discharge_disposition")) in hospice_codes
        ]

    def hospice(self, measurement_period=YEAR_2019):
        return (
            any(
                visit(e) and measurement_period.has_day(visit(e).end)
                for e in self.to_hospice()
            ),
            any(
                measurement_period.has_day(parse_time(r.get("authored_on")))
                for r in self.find("ServiceRequest", "hospice-care", intent="order")
            ),
            any(
                measurement_period.overlaps(self.interval(p, "performed"))
                for p in self.find("Procedure", "hospice-care", status="completed")
            ),
        )

    def reported(self, valueset_names):
        return [
            o
            for o in self.find(
                "Observation",
                valueset_names,
                status="final amended corrected preliminary",
            )
            if any(
                name.startswith("value_") and value is not None
                for name, value in o.items()
            )
        ]

    def pap_tests(self, measurement_period=YEAR_2019):
        hpv_periods = [self.interval(o, "effective") for o in self.reported("hpv-test")]
        tests = []
        for observation in self.reported("pap-test"):
            effective = self.interval(observation, "effective")
            test = SimpleNamespace(resource=observation, taken=effective)
            test.in_3 = bool(effective) and measurement_period.looks_back_on(
                effective.end, 3
            )
            test.in_5 = bool(
                effective
                and measurement_period.looks_back_on(effective.end, 5)
                and is_age_in_range(self.birth, effective.start, 30)
            )
            test.cotested = bool(effective) and any(
                hpv
                and max(
                    hpv.start.hi - effective.start.lo, effective.start.hi - hpv.start.lo
                )
                <= DAY_MS
                for hpv in hpv_periods
            )
            tests.append(test)
        return tests

    def screening(self, measurement_period=YEAR_2019):
        result = SimpleNamespace(
            paps=self.pap_tests(measurement_period),
            has_hospice=any(self.hospice(measurement_period)),
        )
        gender = (self.patient or {}).get("gender")
        result.is_female = None if gender is None else gender == "female"
        result.age_in_range = is_age_in_range(
            self.birth, measurement_period.opening, 23, 64
        )
        result.has_visit = bool(self.qualifying_visits(measurement_period))
        result.eligible = all_of(
            result.is_female, result.age_in_range, result.has_visit
        )
        result.absent = [
            c
            for c in self.find("Condition")
            if has(c.get("code"), "clinical-ext", "K7001")
            and has(c.get("clinical_status"), "condition-clinical", "active")
            and (onset := self.interval(c, "onset"))
            and onset.start.hi < measurement_period.end
        ]
        result.removed = [
            p
            for p in self.find("Procedure", "hysterectomy", status="completed")
            if (performed := self.interval(p, "performed"))
            and performed.end.hi < measurement_period.end
        ]
        result.excluded = bool(result.has_hospice or result.absent or result.removed)
        result.in_3 = [test.resource for test in result.paps if test.in_3]
        result.in_5 = [test.resource for test in result.paps if test.in_5]
        result.cotests = [
            test.resource for test in result.paps if test.in_5 and test.cotested
        ]
        result.numerator = bool(result.in_3 or result.cotests)
        result.flags = (result.eligible, result.excluded, result.numerator)
        result.lists = [
            [test.resource for test in result.paps],
            result.in_3,
            result.in_5,
            result.cotests,
            result.absent,
            result.removed,
        ]
        outcomes = {
            "unknown": result.eligible is None,
            "not_eligible": not result.eligible,
            "excluded": result.excluded,
            "screened": result.numerator,
            "gap": True,
        }
        result.outcome = next(name for name, applies in outcomes.items() if applies)
        return result

    def extensions(self, url):
        return [
            e
            for e in entries(self.patient.get("extensions"))
            if e.get("url") == PROFILE_URL_PREFIX + url
        ]

    def nested_extensions(self, url, *child_urls):
        children = [
            child for e in self.extensions(url) for child in entries(e.get("extension"))
        ]
        return [child for child in children if child.get("url") in child_urls]

    def category_codings(self, category):
        children = self.nested_extensions(f"core/{category}", "ombCategory", "detailed")
        value_codings = [
            child["value_coding"]
            for child in children
            if child.get("value_coding") is not None
        ]
        return {
            (c["system"], c["version"], c["code"], c["display"]) for c in value_codings
        }

    def category_codes(self, category):
        return sorted(
            {coding[2] for coding in self.category_codings(category)} - {None}
        )

    def payers(self):
        groups = defaultdict(list)
        for coverage in self.find("Coverage", "payer"):
            payer = coverage["payer_type"]
            structs = entries([*payer["coding"], coverage["cover_period"]])
            non_null_fields = [
                {k: v for k, v in struct.items() if v is not None} for struct in structs
            ]
            groups[repr((payer["text"], non_null_fields))].append(coverage)
        payer_valueset = self.valuesets[VALUESET_PREFIX + "payer"]
        deduplicated = [
            min(group, key=lambda c: c["resource_id"] or "")
            for group in groups.values()
        ]
        return [
            (c, next(p[1] for p in codings(c["payer_type"]) if p in payer_valueset))
            for c in deduplicated
        ]

    def supplemental(self):
        sex = {"male": "M", "female": "F"}.get(self.patient.get("gender"))
        race, ethnicity = (
            ",".join(self.category_codes(category))
            for category in ("race", "ethnicity")
        )
        return sex, race, ethnicity, len(self.payers())

    def short_stays(self, valueset_names="inpatient", **filters):
        return [
            e
            for e in self.find("Encounter", valueset_names, **filters)
            if visit(e)
            and YEAR_2019.has_instant(visit(e).end)
            and visit(e).length is not None
            and visit(e).length <= 120
        ]

    def inpatient_stays(self):
        return self.short_stays("inpatient", status="finished")

    def handing_over(self, candidates, time):
        return [
            e
            for e in candidates
            if time.full and visit(e) and visit(e).end.full
            if 0 <= time.lo - visit(e).end.lo <= HOUR_MS
        ]

    def last_before(self, candidates, time):
        matches = self.handing_over(candidates, time)
        return max(matches, key=lambda e: (visit(e).end.lo, e["order"]), default=None)

    def ed_visits(self, stay):
        finished_visits = self.find("Encounter", "ed-visit", status="finished")
        return self.handing_over(finished_visits, visit(stay).start)

    def extended(self, stay):
        observation_visit = self.last_before(
            self.find("Encounter", "observation-services"), visit(stay).start
        )
        ed_visit = self.last_before(
            self.find("Encounter", "ed-visit"), visit(observation_visit or stay).start
        )
        return (
            observation_visit,
            ed_visit,
            Period(visit(ed_visit or observation_visit or stay).start, visit(stay).end),
        )

    def icu_entries(self, encounter):
        visit_period = visit(encounter)
        icu_stays = []
        for entry in entries(encounter.get("locations")):
            location = self.named("Location", entry.get("reference"))
            location_period = parse_period(entry.get("period"))
            if (
                location
                and self.in_set(location["location_type"], "icu")
                and visit_period
                and location_period
            ):
                if (
                    visit_period.start.hi <= location_period.start.lo
                    and location_period.end.hi <= visit_period.end.lo
                ):
                    icu_stays.append((location["resource_id"], location_period))
        return sorted(icu_stays, key=lambda entry: entry[1].start.lo)

    def facility(self, encounter):
        locations = (
            self.named("Location", e.get("reference"))
            for e in entries(encounter["locations"])
        )
        first_location = location = next(filter(None, locations), None)
        path = []
        while (
            location
            and location["parent_reference"] is not None
            and location not in path
        ):
            path.append(location)
            location = self.named("Location", location["parent_reference"])
        if location and location["parent_reference"] is None:
            return first_location["resource_id"], location["resource_id"], len(path)
        return first_location and first_location["resource_id"], None, None

    def principal(self, encounter):
        principal_diagnoses = [
            d for d in entries(encounter.get("diagnoses")) if d.get("rank") == 1
        ]
        condition = (
            self.named("Condition", principal_diagnoses[0].get("reference"))
            if len(principal_diagnoses) == 1
            else None
        )
        return len(principal_diagnoses), condition

    def comfort_measures(self):
        orders = self.find("ServiceRequest", "comfort-measures", intent="order")
        procedures = self.find("Procedure", "comfort-measures", status="completed")
        return [(r, parse_time(r.get("authored_on"))) for r in orders] + [
            (p, parse_time(p.get("performed_date_time"))) for p in procedures
        ]

    def statin_orders(self):
        return [
            SimpleNamespace(
                resource=r,
                time=parse_time(r.get("authored_on")),
                not_given=r.get("do_not_perform") is True
                and r["status"] == "completed"
                and self.in_set(r.get("reason_code"), "medical-reason patient-refusal"),
            )
            for r in self.find(
                "MedicationRequest", "statin", status="active completed", intent="order"
            )
            if has(r.get("category"), "request-category", "community", "discharge")
        ]

    def statin_allergies(self):
        return [
            a
            for a in self.find("AllergyIntolerance", "statin-allergen")
            if (
                a["clinical_status"] is None
                or has(a["clinical_status"], "allergy-clinical", "active")
            )
            and has(
                a["verification_status"],
                "allergy-verification",
                "confirmed",
                "unconfirmed",
            )
        ]

    def strokes(self):
        stays = []
        for encounter in self.short_stays("non-elective-inpatient"):
            condition = self.principal(encounter)[1] or {}
            stay = SimpleNamespace(
                encounter=encounter, visit=visit(encounter), condition=condition
            )
            stay.id = encounter["resource_id"]
            stay.ischemic = self.in_set(condition.get("code"), "ischemic-stroke")
            stay.hemorrhagic = self.in_set(condition.get("code"), "hemorrhagic-stroke")
            stay.adult = is_age_in_range(self.birth, stay.visit.start, 18) is True
            if stay.ischemic or stay.hemorrhagic:
                stays.append(stay)
        return stays

    def statin_population(self):
        has_stroke = any(stay.adult for stay in self.strokes())
        return any_of(is_age_in_range(self.birth, YEAR_2019.opening, 18), has_stroke)

    def statin_stays(self):
        stays = [stay for stay in self.strokes() if stay.adult and stay.ischemic]
        for stay in stays:
            start, end = stay.visit
            hospitalization = self.extended(stay.encounter)[2]
            stay.by_disposition = self.in_set(
                stay.encounter.get("discharge_disposition"),
                DISCHARGE_EXCLUSION_VALUESETS,
            )
            stay.by_comfort = any(
                time and hospitalization.start.hi <= time.lo and time.hi <= end.lo
                for _, time in self.comfort_measures()
            )
            orders = [
                o
                for o in self.statin_orders()
                if MeasurementPeriod(start.day, end.day).has_day(o.time)
            ]
            stay.numerator = bool(orders)
            stay.by_not_given = any(order.not_given for order in orders)
            onsets = [
                self.interval(allergy, "onset") for allergy in self.statin_allergies()
            ]
            stay.by_allergy = any(
                onset and onset.start.hi <= end.lo for onset in onsets
            )
            stay.ldl = [
                o["value_quantity"]["value"]
                for o in self.find("Observation", "ldl", status="final amended")
                if (o["value_quantity"] or {}).get("unit") == "mg/dL"
                and o["value_quantity"]["value"] is not None
                and (issued := parse_time(o["issued"]))
                and start.hi - 30 * DAY_MS <= issued.lo
                and issued.hi <= end.lo
            ]
            stay.low_ldl = bool(stay.ldl) and max(stay.ldl) < 70
            stay.excluded = stay.by_disposition or stay.by_comfort
            stay.excepted = stay.by_not_given or stay.by_allergy or stay.low_ldl
        return stays

    def screening_lists(self):
        definition_names = (
            "Pap Test with Results",
            "Pap Test Within 3 Years",
            "PapTest Within 5 Years",
            "Pap Test With HPV Within 5 Years",
            "Absence of Cervix",
            "Surgical Absence of Cervix",
        )
        payers = [coverage for coverage, _ in self.payers()]
        return dict(zip(definition_names, self.screening().lists)) | {
            "SDE Payer": payers
        }

    def statin_lists(self):
        stays = self.statin_stays()
        orders = self.statin_orders()
        return {
            "Denominator": [s.encounter for s in stays],
            "Numerator": [s.encounter for s in stays if s.numerator],
            "Denominator Exclusion": [s.encounter for s in stays if s.excluded],
            "Denominator Exception": [s.encounter for s in stays if s.excepted],
            "Encounter with Max LDL less than 70 mg per dL": [
                s.encounter for s in stays if s.low_ldl
            ],
            "Statin at Discharge": [order.resource for order in orders],
            "Statin Not Given at Discharge": [
                order.resource for order in orders if order.not_given
            ],
            "Statin Allergy": self.statin_allergies(),
            "SDE Payer": [coverage for coverage, _ in self.payers()],
        }

    def statin_counts(self):
        *counts, _ = map(len, self.statin_lists().values())
        return self.statin_population(), *counts, *self.supplemental()

    def illness_encounters(self):
        condition_ids = {
            c["resource_id"] for c in self.find("Condition", "advanced-illness")
        } - {None}
        matches = []
        for e in self.find("Encounter"):
            encounter_type = e.get("encounter_type")
            is_outpatient = self.in_set(
                encounter_type, "outpatient observation-care ed-care nonacute-inpatient"
            )
            is_inpatient = self.in_set(encounter_type, "acute-inpatient")
            references = {d.get("reference") for d in entries(e.get("diagnoses"))} - {
                None
            }
            if (
                (is_outpatient or is_inpatient)
                and visit(e)
                and YEAR_2019.looks_back_on(visit(e).start, 2)
                and any(
                    reference.endswith(tuple(condition_ids)) for reference in references
                )
            ):
                is_exact_match = any(
                    tail(reference) in condition_ids for reference in references
                )
                matches.append(
                    (e["resource_id"], is_outpatient, is_inpatient, is_exact_match)
                )
        return matches

    def dementia_dispenses(self):
        lookback_period = MeasurementPeriod(date(2018, 1, 1), date(2019, 12, 31))
        dispenses = self.find("MedicationDispense", "dementia-medication")
        return [
            d
            for d in dispenses
            if lookback_period.has_day(parse_time(d["performed_date_time"]))
        ]

    def frailty_signs(self):
        def occurs_in_period(resource, choice):
            date_in_period = YEAR_2019.has_day(
                parse_time(resource.get(f"{choice}_date_time"))
            )
            return date_in_period or YEAR_2019.overlaps(
                parse_period(resource.get(f"{choice}_period"))
            )

        def uses_frailty_device(statement):
            device = self.named("Device", statement["device_reference"]) or {}
            return self.in_set(device.get("code"), "frailty-device")

        orders = self.find("DeviceRequest", "frailty-device")
        return (
            any(YEAR_2019.has_day(parse_time(r["authored_on"])) for r in orders),
            any(
                occurs_in_period(u, "performed") and uses_frailty_device(u)
                for u in self.find("DeviceUseStatement")
            ),
            any(
                occurs_in_period(c, "onset")
                for c in self.find("Condition", "frailty-diagnosis")
            ),
            any(
                occurs_in_period(e, "visit")
                for e in self.find("Encounter", "frailty-encounter")
            ),
            any(
                occurs_in_period(o, "effective")
                for o in self.find("Observation", "frailty-symptom")
            ),
        )

    def frailty_exclusions(self):
        outpatient_count = sum(row[1] for row in self.illness_encounters())
        inpatient_count = sum(row[2] for row in self.illness_encounters())
        dispense_count = len(self.dementia_dispenses())
        is_frail = any(self.frailty_signs())
        has_advanced_illness = (
            outpatient_count >= 2 or inpatient_count > 0 or dispense_count > 0
        )
        period_start = YEAR_2019.opening
        exclusion_with_over_80_rule = any_of(
            all_of(
                is_age_in_range(self.birth, period_start, 66, 80),
                is_frail,
                has_advanced_illness,
            ),
            all_of(is_age_in_range(self.birth, period_start, 81), is_frail),
        )
        exclusion_without_over_80_rule = all_of(
            is_age_in_range(self.birth, period_start, 65),
            is_frail,
            has_advanced_illness,
        )
        return (
            outpatient_count,
            inpatient_count,
            dispense_count,
            is_frail,
            has_advanced_illness,
            exclusion_with_over_80_rule,
            exclusion_without_over_80_rule,
        )

    def errors(self):
        """Yield (resource, error code) for each data error that prevents measure evaluation."""
        multi_ed_stay_keys = [
            e["order"] for e in self.inpatient_stays() if len(self.ed_visits(e)) > 1
        ]
        for resource in self.resources:
            error_codes = (
                {"several_principal_diagnoses"}
                if self.principal(resource)[0] > 1
                else set()
            )
            if (
                resource["resource_type"] == "Encounter"
                and resource["order"] in multi_ed_stay_keys
            ):
                error_codes.add("several_ed_visits")
            for choice in ("effective", "onset", "abatement", "performed", "visit"):
                value_type, value = resolve_choice(resource, choice)
                if value_type in ("timing", "string"):
                    error_codes.add(f"{value_type}_value")
                if value_type == "period":
                    start = parse_time(value["start"])
                    end = parse_time(value["end"])
                    if start and end and start.lo > end.hi:
                        error_codes.add("reversed_period")
            yield from ((resource, error_code) for error_code in error_codes)

    def care_spells(self, measurement_period=YEAR_2019):
        return merge_periods(
            map(visit, self.find("Encounter", "residential-care nursing-facility")),
            measurement_period,
        )

    def care_days(self, measurement_period=YEAR_2019):
        care_periods = self.care_spells(measurement_period)
        return (
            sum((end - start) // DAY_MS for start, end, _ in care_periods)
            if care_periods
            else None
        )
