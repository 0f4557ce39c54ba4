"""Reference implementations of the typed-table queries, each named after the query it verifies."""

import copy
import hashlib
import string
from collections import Counter, defaultdict
from datetime import date, timedelta

from tests.brute_force.expected import per_patient, per_subject, whole
from tests.brute_force.record import YEAR_2019, PatientRecord, visit
from tests.brute_force.values import (
    DAY_MS,
    HOUR_MS,
    CODE_SYSTEM_PREFIX,
    MeasurementPeriod,
    Period,
    add_months,
    is_age_in_range,
    all_of,
    get_period_bounds,
    calendar_year,
    resolve_choice,
    codings,
    earliest,
    entries,
    get_first_coding,
    has,
    midnight,
    parse_period,
    parse_time,
    millis_to_timestamp,
    tail,
)

MILLISECOND = timedelta(milliseconds=1)


def _get_resource_id(resource):
    return resource and resource["resource_id"]


def _safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


@per_subject
def qualifying_encounters(r):
    return [
        (_get_resource_id(e), *get_period_bounds(visit(e)))
        for e in r.qualifying_visits()
    ]


@per_patient
def hospice_flags(r):
    return *r.hospice(), any(r.hospice())


@per_patient
def screening_population(r):
    s = r.screening()
    return s.is_female, s.age_in_range, s.has_visit, s.eligible


@per_subject
def pap_test_evidence(r):
    return [
        (_get_resource_id(t.resource), *get_period_bounds(t.taken), t.in_3, t.in_5)
        for t in r.pap_tests()
    ]


@per_subject
def pap_hpv_cotests(r):
    return [
        (_get_resource_id(t.resource), get_period_bounds(t.taken)[0])
        for t in r.pap_tests()
        if t.in_5 and t.cotested
    ]


@per_subject
def absence_of_cervix(r):
    return [
        (_get_resource_id(c), get_period_bounds(r.interval(c, "onset"))[0])
        for c in r.screening().absent
    ]


@per_subject
def surgical_absence_of_cervix(r):
    return [
        (_get_resource_id(p), get_period_bounds(r.interval(p, "performed"))[1])
        for p in r.screening().removed
    ]


@per_subject
def screening_evidence(r):
    return [
        (title, _get_resource_id(item))
        for title, items in r.screening_lists().items()
        for item in items
    ]


@per_subject
def statin_evidence(r):
    return [
        (title, _get_resource_id(item))
        for title, items in r.statin_lists().items()
        for item in items
    ]


@per_subject
def non_elective_encounters(r):
    return [
        (_get_resource_id(e), e["status"], visit(e).length)
        for e in r.short_stays("non-elective-inpatient")
    ]


@per_patient
def statin_population(r):
    return any(stay.adult for stay in r.strokes()), r.statin_population()


@per_patient
def screening_exclusions(r):
    s = r.screening()
    return len(s.absent), len(s.removed), s.has_hospice, s.excluded


@per_patient
def screening_measure(r):
    s = r.screening()
    return s.eligible, *s.flags, *map(len, s.lists), *r.supplemental()


@per_subject
def race_ethnicity_codes(r):
    categories = ("race", "ethnicity") if r.patient else ()
    return [
        (category, *coding)
        for category in categories
        for coding in r.category_codings(category)
    ]


@per_subject
def payer_coverages(r):
    for coverage, code in r.payers():
        period = coverage["cover_period"] or {}
        yield _get_resource_id(coverage), code, period.get("start"), period.get("end")


@per_subject
def stroke_encounters(r):
    for s in r.strokes():
        flags = s.ischemic, s.hemorrhagic, s.adult, s.adult and s.ischemic
        yield s.id, _get_resource_id(s.condition), s.visit.length, *flags


@per_subject
def comfort_measures(r):
    return [
        (c["resource_type"], _get_resource_id(c), earliest(time))
        for c, time in r.comfort_measures()
    ]


@per_subject
def statin_exclusions(r):
    return [
        (s.id, s.by_disposition, s.by_comfort) for s in r.statin_stays() if s.excluded
    ]


@per_subject
def statin_orders(r):
    return [
        (_get_resource_id(order.resource), earliest(order.time), order.not_given)
        for order in r.statin_orders()
    ]


@per_subject
def statin_allergies(r):
    for allergy in r.statin_allergies():
        onset = r.interval(allergy, "onset")
        is_confirmed = has(
            allergy["verification_status"], "allergy-verification", "confirmed"
        )
        yield _get_resource_id(allergy), is_confirmed, bool(onset), get_period_bounds(
            onset
        )[0]


@per_subject
def stroke_max_ldl(r):
    return [
        (s.id, len(s.ldl), max(s.ldl, default=None), s.low_ldl)
        for s in r.statin_stays()
    ]


@per_subject
def statin_exceptions(r):
    return [
        (s.id, s.by_not_given, s.by_allergy, s.low_ldl)
        for s in r.statin_stays()
        if s.excepted
    ]


@per_subject
def statin_measure(r):
    return [
        (s.id, *get_period_bounds(s.visit), s.excluded, s.excepted, s.numerator)
        for s in r.statin_stays()
    ]


@whole
def statin_rate_by_facility(data):
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for r in data.subjects:
        for s in r.statin_stays():
            facility = r.facility(s.encounter)[1] or "(none)"
            for quarter in (0, (get_period_bounds(s.visit)[1].month + 2) // 3):
                outcome_index = [s.excluded, s.numerator, s.excepted, True].index(True)
                groups[facility, quarter][outcome_index] += 1
    return [
        (*key, sum(counts), *counts, _safe_divide(counts[1], counts[1] + counts[3]))
        for key, counts in groups.items()
    ]


@per_subject
def inpatient_encounters(r):
    return [
        (_get_resource_id(e), *get_period_bounds(visit(e)), visit(e).length)
        for e in r.inpatient_stays()
    ]


@per_subject
def hospitalizations(r):
    for stay in r.inpatient_stays():
        ed_visits = r.ed_visits(stay)
        if len(ed_visits) > 1:
            yield _get_resource_id(stay), len(ed_visits), None, None, get_period_bounds(
                visit(stay)
            )[1], None
        else:
            ed_visit = ed_visits[0] if ed_visits else None
            period = Period(visit(ed_visit or stay).start, visit(stay).end)
            yield _get_resource_id(stay), len(ed_visits), _get_resource_id(
                ed_visit
            ), *get_period_bounds(period), period.length


def _get_location_rows(r, stay):
    ed_visits = r.ed_visits(stay)
    sources = (
        [] if len(ed_visits) > 1 else [*((e, True) for e in ed_visits), (stay, False)]
    )
    locations = [
        (entry, from_ed) for e, from_ed in sources for entry in entries(e["locations"])
    ]
    return [
        (
            position,
            from_ed,
            tail(entry.get("reference")),
            *get_period_bounds(parse_period(entry.get("period"))),
        )
        for position, (entry, from_ed) in enumerate(locations)
    ]


@per_subject
def hospitalization_locations(r):
    return [
        (_get_resource_id(stay), *row)
        for stay in r.inpatient_stays()
        for row in _get_location_rows(r, stay)
    ]


@per_subject
def hospital_arrival_times(r):
    for stay in r.inpatient_stays():
        rows = sorted(
            _get_location_rows(r, stay),
            key=lambda row: (row[3] is not None, row[3] or 0),
        )
        yield _get_resource_id(stay), len(rows), *(
            (rows[0][3], rows[0][2]) if rows else (None, None)
        )


@per_subject
def hospitalizations_with_observation(r):
    for stay in r.inpatient_stays():
        observation_visit, ed_visit, period = r.extended(stay)
        yield _get_resource_id(stay), _get_resource_id(
            observation_visit
        ), _get_resource_id(ed_visit), *get_period_bounds(period), period.length


@per_subject
def first_icu_stays(r):
    for encounter in r.find("Encounter"):
        if icu_stays := r.icu_entries(encounter):
            yield _get_resource_id(encounter), icu_stays[0][0], *get_period_bounds(
                icu_stays[0][1]
            ), len(icu_stays)


@per_subject
def admission_day_windows(r):
    def offset_from_midnight(time, millis):
        return (
            millis_to_timestamp(midnight(time.day) - time.offset * 60_000 + millis)
            if time.day
            else None
        )

    for stay in r.inpatient_stays():
        icu_stays = r.icu_entries(stay)
        admission_time = visit(stay).start
        yield (
            _get_resource_id(stay),
            offset_from_midnight(r.extended(stay)[2].start, 0),
            offset_from_midnight(admission_time, 2 * DAY_MS - 1),
            (
                offset_from_midnight(icu_stays[0][1].start, 2 * DAY_MS - 1)
                if icu_stays
                else None
            ),
            offset_from_midnight(admission_time, 1),
        )


@per_subject
def observations_during_stays(r):
    periods = [
        period for o in r.find("Observation") if (period := r.interval(o, "effective"))
    ]
    for stay in r.inpatient_stays():
        start, end = visit(stay)
        periods_in_stay = [
            period
            for period in periods
            if start.hi <= period.start.lo and period.end.hi <= end.lo
        ]
        min_start = min((period.start.lo for period in periods_in_stay), default=None)
        max_end = max((period.end.hi for period in periods_in_stay), default=None)
        yield _get_resource_id(stay), len(periods_in_stay), millis_to_timestamp(
            min_start
        ), millis_to_timestamp(max_end)


@per_subject
def encounter_chains(r):
    encounters = r.find(
        "Encounter", "ed-visit observation-services inpatient nonacute-inpatient"
    )
    timed_encounters = [
        e for e in encounters if visit(e) and visit(e).start.full and visit(e).end.full
    ]
    predecessors = {}
    for encounter in timed_encounters:
        start = visit(encounter).start
        prior_encounters = [e for e in timed_encounters if visit(e).start.lo < start.lo]
        predecessors[_get_resource_id(encounter)] = r.last_before(
            prior_encounters, start
        )
    for encounter in timed_encounters:
        root, hops = encounter, 0
        while predecessors[_get_resource_id(root)]:
            root = predecessors[_get_resource_id(root)]
            hops = hops + 1
        yield _get_resource_id(encounter), _get_resource_id(root), get_period_bounds(
            visit(root)
        )[0], hops


@per_subject
def encounter_facilities(r):
    return [(_get_resource_id(e), *r.facility(e)) for e in r.find("Encounter")]


@per_subject
def advanced_illness_encounters(r):
    return r.illness_encounters()


@per_subject
def dementia_dispenses(r):
    return [
        (_get_resource_id(d), earliest(parse_time(d["performed_date_time"])))
        for d in r.dementia_dispenses()
    ]


@per_patient
def frailty_flags(r):
    return *r.frailty_signs(), any(r.frailty_signs())


@per_patient
def frailty_exclusions(r):
    return r.frailty_exclusions()


@per_subject
def long_term_care_periods(r):
    return [
        (
            millis_to_timestamp(start),
            millis_to_timestamp(end),
            n,
            (end - start) // DAY_MS,
        )
        for start, end, n in r.care_spells()
    ]


@per_patient
def long_term_care_days(r):
    days = r.care_days()
    return days, None if days is None else days > 90


def compute_cholesterol_flags(r, period):
    ldl_results = r.find("Observation", "ldl", status="final amended")
    return (
        all_of(
            is_age_in_range(r.birth, period.opening, 40, 75),
            bool(r.qualifying_visits(period)),
        ),
        any(r.hospice(period)) or (r.care_days(period) or 0) > 90,
        any(period.has_instant(parse_time(o["issued"])) for o in ldl_results),
    )


@per_patient
def custom_measure(r):
    return compute_cholesterol_flags(
        r, MeasurementPeriod(date(2018, 7, 1), date(2019, 6, 30))
    )


@per_subject
def age_at_encounter(r):
    birth_date = r.birth and r.birth.day
    for encounter in r.find("Encounter"):
        visit_date = visit(encounter) and visit(encounter).start.day
        if birth_date and visit_date and birth_date <= visit_date:
            months = (
                (visit_date.year - birth_date.year) * 12
                + visit_date.month
                - birth_date.month
                - (visit_date.day < birth_date.day)
            )
            yield _get_resource_id(encounter), visit_date, months // 12, months, (
                visit_date - birth_date
            ).days
        else:
            yield _get_resource_id(encounter), visit_date, None, None, None


@per_subject
def procedure_intervals(r):
    for procedure in r.find("Procedure"):
        period = r.interval(procedure, "performed")
        yield _get_resource_id(procedure), resolve_choice(procedure, "performed")[
            0
        ], bool(period), *get_period_bounds(period)


@per_subject
def condition_prevalence_periods(r):
    for condition in r.find("Condition"):
        onset = get_period_bounds(r.interval(condition, "onset"))
        abatement_period = r.interval(condition, "abatement")
        abatement = get_period_bounds(abatement_period)
        if resolve_choice(condition, "abatement")[0] == "boolean":
            recorded_at = earliest(parse_time(condition["recorded_date"]))
            abatement = onset[1], recorded_at and recorded_at - MILLISECOND
        end = abatement[1] and abatement[1] - MILLISECOND
        end_state = "known" if end else "unbounded" if abatement_period else "unknown"
        yield _get_resource_id(condition), *onset, *abatement, end, end_state


@per_subject
def encounter_diagnoses(r):
    for encounter in r.find("Encounter"):
        for position, entry in enumerate(entries(encounter["diagnoses"])):
            condition = r.named("Condition", entry.get("reference"))
            diagnosis_fields = (
                entry.get("rank"),
                tail(entry.get("reference")),
                bool(condition),
            )
            yield _get_resource_id(
                encounter
            ), position, *diagnosis_fields, *get_first_coding(
                condition and condition["code"]
            )


@per_subject
def principal_diagnoses(r):
    for encounter in r.find("Encounter"):
        count, condition = r.principal(encounter)
        outcome = {0: "none", 1: "found" if condition else "unresolved"}.get(
            count, "ambiguous"
        )
        yield _get_resource_id(encounter), outcome, _get_resource_id(
            condition
        ), *get_first_coding(condition and condition["code"])


@per_subject
def medication_codes(r):
    for request in r.find("MedicationRequest"):
        source, concept = "inline", request["code"]
        if concept is None:
            medication = r.named("Medication", request["medication_reference"])
            source, concept = (
                ("referenced", medication["code"])
                if medication
                else (
                    "unresolved",
                    None,
                )
            )
        yield _get_resource_id(request), source, *get_first_coding(concept), r.in_set(
            concept, "statin"
        )


@per_subject
def encounter_provenance(r):
    for encounter in r.find("Encounter"):
        matches = [
            p
            for p in r.find("Provenance")
            if _get_resource_id(encounter) in map(tail, p["targets"] or [])
        ]
        unique_match = matches[0] if len(matches) == 1 else None
        yield _get_resource_id(encounter), len(matches), _get_resource_id(
            unique_match
        ), unique_match and earliest(parse_time(unique_match["recorded"]))


@per_patient
def patient_extensions(r):
    for extensions in (
        r.extensions("quality/care-program"),
        r.extensions("base/birth-place"),
        r.nested_extensions("core/race", "text"),
    ):
        yield len(extensions)
        yield extensions[0]["value_string"] if len(extensions) == 1 else None


@per_subject
def normalize_observations(r):
    for o in r.find("Observation"):
        period, (value_type, value) = r.interval(o, "effective"), resolve_choice(
            o, "value"
        )
        offset = period.start.offset if get_period_bounds(period)[0] else None
        quantity = (
            (value["value"], value["unit"])
            if value_type == "quantity"
            else (None, None)
        )
        text_by_type = {"string": value, "boolean": str(value).lower()}
        text = (
            get_first_coding(value)[1]
            if value_type == "concept"
            else text_by_type.get(value_type)
        )
        issued_at = earliest(parse_time(o["issued"]))
        yield _get_resource_id(o), *get_first_coding(o["code"]), *get_period_bounds(
            period
        ), offset, issued_at, value_type, *quantity, text


def _get_main_codings(resource):
    return set(
        codings(
            [
                *(resource.get("encounter_type") or []),
                *map(resource.get, ("payer_type", "code")),
            ]
        )
    )


def get_matching_valuesets(resource, valuesets):
    resource_codings = _get_main_codings(resource)
    return [url for url, codes in valuesets.items() if resource_codings & codes]


@per_subject
def valueset_membership(r):
    for resource in r.resources:
        for url in get_matching_valuesets(resource, r.valuesets):
            yield resource["table"], resource["resource_type"], _get_resource_id(
                resource
            ), url


@whole
def unmapped_codes(data):
    def normalize_coding(coding):
        ascii_upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
        return coding[0], coding[1].strip(" ").translate(ascii_upper)

    known_codings = {
        normalize_coding(coding)
        for codes in data.valuesets.values()
        for coding in codes
    }
    subjects_by_code = defaultdict(list)
    for r in data.subjects:
        for resource in r.resources:
            for coding in (
                []
                if get_matching_valuesets(resource, data.valuesets)
                else _get_main_codings(resource)
            ):
                if None not in coding:
                    subjects_by_code[resource["table"], coding].append(r.key)
    for (table, coding), subjects in subjects_by_code.items():
        yield table, *coding, len(subjects), len(set(subjects)), normalize_coding(
            coding
        ) in known_codings


@per_subject
def latest_results(r):
    for name in ("ldl", "glucose", "systolic-pressure", "body-weight"):
        candidates = [
            (period.end.hi, _get_resource_id(o), o["value_quantity"])
            for o in r.find("Observation", name, status="final amended corrected")
            if (o["value_quantity"] or {}).get("value") is not None
            and (period := r.interval(o, "effective"))
            and period.end.hi <= YEAR_2019.end
        ]
        if candidates:
            end, latest_id, quantity = max(candidates)
            yield name, len(candidates), latest_id, millis_to_timestamp(end), quantity[
                "value"
            ], quantity["unit"]


def _compute_measure_score(outcomes):
    counts = Counter(outcomes)
    eligible = counts["excluded"] + counts["screened"] + counts["gap"]
    return (eligible, counts["excluded"], counts["screened"]), _safe_divide(
        counts["screened"], eligible - counts["excluded"]
    )


@whole
def screening_rate_summary(data):
    groups = defaultdict(list)
    for r in data.patients:
        outcome = r.screening().outcome
        strata = {
            "all": ["all"],
            "sex": {r.supplemental()[0]} - {None},
            "race": r.category_codes("race"),
            "ethnicity": r.category_codes("ethnicity"),
            "payer": {code for _, code in r.payers()},
        }
        for dimension, values in strata.items():
            for stratum in values or ["(none)"]:
                groups[dimension, stratum].append(outcome)
    for key, outcomes in groups.items():
        counts, rate = _compute_measure_score(outcomes)
        yield *key, len(outcomes), outcomes.count("unknown"), *counts, rate


@whole
def screening_rate_by_year(data):
    for year in range(2017, 2021):
        results = [r.screening(calendar_year(year)) for r in data.patients]
        counts, rate = _compute_measure_score(s.outcome for s in results)
        yield year, *counts, sum(
            s.outcome == "screened" and not s.in_3 for s in results
        ), rate


@per_subject
def screening_care_gaps(r):
    if r.patient and r.screening().outcome == "gap":
        test_periods = [test.taken for test in r.pap_tests() if test.taken]
        last_test_end = millis_to_timestamp(
            max(
                (t.end.hi for t in test_periods if t.end.hi < YEAR_2019.end),
                default=None,
            )
        )
        tested_after_period = any(t.start.lo > YEAR_2019.end for t in test_periods)
        start, visit_id = max(
            (visit(e).start.lo, _get_resource_id(e)) for e in r.qualifying_visits()
        )
        yield (
            "overdue" if last_test_end else "no_dated_test"
        ), last_test_end, tested_after_period, visit_id, millis_to_timestamp(start)


@whole
def chart_review_sample(data):
    strata = defaultdict(list)
    for r in data.patients:
        strata[r.screening().outcome].append(r.key)
    for stratum in ("excluded", "screened", "gap"):
        keys = sorted(
            strata[stratum], key=lambda k: hashlib.sha256(f"2019:{k}".encode()).digest()
        )
        for rank, key in enumerate(keys[:30], start=1):
            yield key, stratum, rank, len(keys), len(keys) / len(keys[:30])


@whole
def linked_patient_screening(data):
    records = {r.key: r for r in data.patients}
    components = {key: frozenset([key]) for key in records}
    for key, r in records.items():
        if r.patient["replaced_by"] in records:
            merged = components[key] | components[r.patient["replaced_by"]]
            components.update(dict.fromkeys(merged, merged))
    for component in set(components.values()):
        resources = [
            resource for key in component for resource in records[key].resources
        ]
        s = PatientRecord(
            min(component), records[min(component)].patient, resources, data.valuesets
        ).screening()
        yield min(component), len(component), *s.flags, len(s.paps)


@whole
def system_alias_impact(data):
    def resolve_alias(system):
        return (
            CODE_SYSTEM_PREFIX + "clinical-ext"
            if system == CODE_SYSTEM_PREFIX + "clinical"
            else system
        )

    def apply_aliases(value):
        if isinstance(value, dict) and "system" in value:
            value["system"] = resolve_alias(value["system"])
        elif isinstance(value, dict | list):
            for child in value.values() if isinstance(value, dict) else value:
                apply_aliases(child)
        return value

    valuesets = {
        url: {(resolve_alias(s), c) for s, c in codes}
        for url, codes in data.valuesets.items()
    }
    for r in data.patients:
        s = PatientRecord(
            r.key, r.patient, apply_aliases(copy.deepcopy(r.resources)), valuesets
        ).screening()
        yield r.key, r.screening().excluded, s.has_hospice, bool(s.absent), s.excluded


@per_patient
def late_data_restatement(r):
    tables = (
        "encounters",
        "observations",
        "conditions",
        "care_events",
        "care_requests",
    )
    resources = [resource for resource in r.resources if resource["table"] in tables]
    on_time_resources = [
        resource for resource in resources if resource["last_updated"].year < 2020
    ]
    original_flags = (
        PatientRecord(r.key, r.patient, on_time_resources, r.valuesets)
        .screening()
        .flags
    )
    restated_flags = r.screening().flags
    return (
        len(resources) - len(on_time_resources),
        *original_flags,
        *restated_flags,
        original_flags != restated_flags,
    )


def style(reference):
    styles = {
        "versioned": "/_history/" in reference,
        "urn": reference.startswith("urn:"),
        "absolute": "://" in reference,
        "relative": "/" in reference,
    }
    return next((name for name, is_match in styles.items() if is_match), "bare")


@whole
def reference_integrity(data):
    groups = defaultdict(list)
    for r in data.subjects:
        for x in r.resources:
            for kind, target_types, references in (
                (
                    "diagnosis",
                    "Condition",
                    [d.get("reference") for d in entries(x.get("diagnoses"))],
                ),
                (
                    "location",
                    "Location",
                    [p.get("reference") for p in entries(x.get("locations"))],
                ),
                ("medication", "Medication", [x.get("medication_reference")]),
                ("device", "Device", [x.get("device_reference")]),
                ("target", "Encounter Condition", x.get("targets") or []),
            ):
                for reference in (
                    reference for reference in references if reference is not None
                ):
                    is_resolved = any(
                        r.named(name, reference) for name in target_types.split()
                    )
                    groups[kind, style(reference)].append((r.key, is_resolved))
    for key, results in groups.items():
        dangling = [subject for subject, is_resolved in results if not is_resolved]
        yield *key, len(results), len(results) - len(dangling), len(set(dangling))


@whole
def time_quality_profile(data):
    fields = (
        """patients.birth_date encounters.visit_period.start encounters.visit_period.end
        observations.effective_date_time observations.issued conditions.onset_date_time
        care_events.performed_date_time care_requests.authored_on""".split()
    )
    rows = [x for r in data.subjects for x in r.resources]
    rows += [{"table": "patients"} | r.patient for r in data.patients]
    groups = defaultdict(list)
    for field in fields:
        table, *path = field.split(".")
        for value in (row for row in rows if row["table"] == table):
            for name in path:
                value = (value or {}).get(name)
            time = parse_time(value)
            time_format = (
                "missing" if value is None else time.form if time else "unreadable"
            )
            groups[field, time_format].append(time)
    for key, times in groups.items():
        min_ms = min((time.lo for time in times if time), default=None)
        max_ms = max((time.hi for time in times if time), default=None)
        yield *key, len(times), millis_to_timestamp(min_ms), millis_to_timestamp(max_ms)


@per_subject
def evaluation_errors(r):
    return [
        (x["table"], x["resource_type"], _get_resource_id(x), error)
        for x, error in r.errors()
    ]


@per_subject
def stream_pap_hpv_cotests(r):
    return [
        (_get_resource_id(test.resource), get_period_bounds(test.taken)[0])
        for test in r.pap_tests()
        if test.cotested
    ]


@per_subject
def stream_last_pap_test(r):
    dated_tests = [
        (end, _get_resource_id(test.resource))
        for test in r.pap_tests()
        if (end := get_period_bounds(test.taken)[1])
    ]
    if dated_tests:
        end, latest_id = max(dated_tests)
        yield len(dated_tests), latest_id, end, add_months(end.date(), 36)


@whole
def stream_daily_result_counts(data):
    empty_record = PatientRecord(None, None, [], data.valuesets)
    groups = defaultdict(list)
    for o in data.table("observations"):
        issued_at = earliest(parse_time(o["issued"]))
        for name in ("pap-test", "hpv-test", "ldl"):
            if issued_at and empty_record.in_set(o["code"], name):
                is_late = o["last_updated"] - issued_at > timedelta(hours=720)
                groups[name, issued_at.date()].append(
                    (o["subject_key"], _get_resource_id(o), is_late)
                )
    for key, deliveries in groups.items():
        distinct_results = set(deliveries)
        yield *key, len(deliveries), len(distinct_results), sum(
            is_late for _, _, is_late in distinct_results
        )


@per_subject
def results_with_related(r):
    candidates = [
        (
            o,
            time.lo,
            {coding for coding in codings(o["code"]) if None not in coding},
            *quantity.values(),
        )
        for o in r.find("Observation", status="final amended corrected")
        if (time := parse_time(o["effective_date_time"])) and time.full
        if (quantity := o["value_quantity"]) and None not in quantity.values()
    ]
    for observation, time, codes, value, unit in candidates:
        if any(
            0 < time - prior_time <= 72 * HOUR_MS
            and 4 * abs(value - prior_value) > abs(prior_value)
            for _, prior_time, prior_codes, prior_value, prior_unit in candidates
            if unit == prior_unit and codes & prior_codes
        ):
            yield _get_resource_id(observation), millis_to_timestamp(time), value, unit
