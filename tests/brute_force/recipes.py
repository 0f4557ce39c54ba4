"""Reference implementations that compute the expected rows for each recipe."""

import hashlib
from collections import Counter, defaultdict

from tests.brute_force.expected import per_patient, per_subject, whole
from tests.brute_force.from_tables import (
    condition_prevalence_periods,
    screening_population,
    style,
)
from tests.brute_force.record import (
    DISCHARGE_EXCLUSION_VALUESETS,
    YEAR_2019,
    merge_periods,
    visit,
)
from tests.brute_force.values import (
    DAY_MS,
    MeasurementPeriod,
    add_months,
    is_age_in_range,
    all_of,
    get_period_bounds,
    resolve_choice,
    codings,
    earliest,
    entries,
    get_first_coding,
    has,
    midnight,
    get_possible_ages,
    parse_period,
    parse_time,
    millis_to_timestamp,
    tail,
)


def _get_resources_by_type(data, resource_type):
    rows = (
        (f.file_path, index, row) for f in data.charts for index, row in f.chart.items()
    )
    return [entry for entry in rows if entry[2]["resource_type"] == resource_type]


def _get_coverage_periods(r):
    return {
        c["resource_id"]: parse_period(c["cover_period"])
        for c in r.find("Coverage", "payer")
    }


def _get_intervals(r, resource_type, choice, **filters):
    return {
        x["resource_id"]: r.interval(x, choice)
        for x in r.find(resource_type, **filters)
    }


def _get_ldl_results(r):
    return [
        (o, parse_time(o["issued"]))
        for o in r.find("Observation", "ldl", status="final amended")
    ]


def _offset_from_midnight(time, millis=0):
    return (
        millis_to_timestamp(midnight(time.day) - time.offset * 60_000 + millis)
        if time and time.day
        else None
    )


@whole
def file_inventory(data):
    for f in data.files:
        content = f.json_text.encode()
        checksum = hashlib.sha256(content).hexdigest()
        yield f.file_path, f.sender, f.modified_at, len(content), checksum


@whole
def document_shapes(data):
    for f in data.files:
        max_depth = max((depth for depth, _, _ in f.entries), default=None)
        yield f.file_path, f.root and f.root["resourceType"], max_depth


@whole
def files_without_one_patient(data):
    return [
        (f.file_path, f.sender, n)
        for f in data.files
        if f.root and (n := f.patient_count) != 1
    ]


@whole
def chart_index(data):
    for f in data.charts:
        for index, row in f.chart.items():
            resource_key = row["resource_type"], row["resource_id"]
            yield f.sender, f.patient_id, f.file_path, index, *resource_key


@whole
def encounters_in_files(data):
    for path, index, e in _get_resources_by_type(data, "Encounter"):
        period = e["visit_period"] or {}
        counts = len(e["diagnoses"] or []), len(e["locations"] or [])
        yield path, index, e["status"], period.get("start"), period.get("end"), *counts


@whole
def observation_values_in_files(data):
    for path, index, o in _get_resources_by_type(data, "Observation"):
        quantity = map((o["value_quantity"] or {}).get, ("value", "unit"))
        other_values = o["value_integer"], o["value_boolean"]
        yield path, index, *get_first_coding(o["code"]), *quantity, *other_values


@whole
def cleaned_bundles(data):
    for f in data.charts:
        bundle_entries = [
            {"fullUrl": row["full_url"], "resource": row["json"]}
            for row in f.chart.values()
        ]
        bundle_entries = [
            {name: value for name, value in e.items() if value is not None}
            for e in bundle_entries
        ]
        yield f.file_path, {
            "resourceType": "Bundle",
            "type": "collection",
            "entry": bundle_entries,
        }


@per_patient
def statin_definitions(r):
    return r.statin_counts()


@per_patient
def population_as_json(r):
    return screening_population(r)


@per_subject
def procedures_of_patients(r):
    return [(p["resource_id"], p["status"]) for p in r.find("Procedure") if r.patient]


@per_subject
def hpv_tests(r):
    return [(o["resource_id"], o["status"]) for o in r.find("Observation", "hpv-test")]


@per_subject
def refused_prescriptions(r):
    requests = r.find("MedicationRequest")
    return [
        [m["resource_id"]]
        for m in requests
        if r.in_set(m["reason_code"], "patient-refusal")
    ]


@per_subject
def absent_cervix_conditions(r):
    return [
        [c["resource_id"]]
        for c in r.find("Condition")
        if has(c["code"], "clinical-ext", "K7001")
    ]


@per_subject
def problem_list(r):
    for c in r.find("Condition"):
        if has(c["clinical_status"], "condition-clinical", "active"):
            yield c["resource_id"], *get_first_coding(c["code"])


@per_subject
def discharge_flags(r):
    for e in r.find("Encounter"):
        if (disposition := e["discharge_disposition"]) is not None:
            yield e["resource_id"], *(
                r.in_set(disposition, name)
                for name in DISCHARGE_EXCLUSION_VALUESETS.split()
            )


@per_subject
def hospice_discharges(r):
    return [
        (e["resource_id"], *get_first_coding(e["discharge_disposition"]))
        for e in r.to_hospice()
    ]


@per_subject
def open_orders(r):
    for resource in r.resources:
        if resource.get("intent") == "order" and resource["status"] in (
            "active",
            "on-hold",
        ):
            yield resource["resource_id"], resource["resource_type"], resource["status"]


@per_subject
def prescriptions_to_query(r):
    for m in r.find("MedicationRequest"):
        if m["status"] is None or (m["do_not_perform"] and not m["reason_code"]):
            yield m["resource_id"], m["status"], m["do_not_perform"]


@per_subject
def encounters_with_comorbidity(r):
    for e in r.find("Encounter"):
        if any((d.get("rank") or 0) > 1 for d in entries(e["diagnoses"])):
            yield [e["resource_id"]]


@per_subject
def patients_of_screening_age(r):
    if is_age_in_range(r.birth, YEAR_2019.opening, 23, 64):
        yield r.patient["gender"], r.patient["birth_date"]


@per_subject
def low_ldl_results(r):
    for o in r.find("Observation", "ldl", status="final amended"):
        value, unit = map((o["value_quantity"] or {}).get, ("value", "unit"))
        if unit == "mg/dL" and value is not None and value < 70:
            yield o["resource_id"], value


@per_subject
def units_in_use(r):
    observations = [o for o in r.find("Observation") if o["value_quantity"]]
    return {
        (*get_first_coding(o["code"]), o["value_quantity"]["unit"])
        for o in observations
    }


@per_subject
def coded_results(r):
    observations = [
        o for o in r.find("Observation") if resolve_choice(o, "value")[0] == "concept"
    ]
    return [
        (o["resource_id"], *get_first_coding(o["value_concept"])) for o in observations
    ]


@per_subject
def encounter_stages(r):
    stage_by_status = {
        "planned": "ahead",
        "finished": "over",
        "cancelled": "void",
        "entered-in-error": "void",
    }
    stage_by_status |= dict.fromkeys(
        ["arrived", "triaged", "in-progress", "onleave"], "under way"
    )
    return [
        (e["resource_id"], stage_by_status.get(e["status"], "unknown"))
        for e in r.find("Encounter")
    ]


@per_subject
def cover_intervals(r):
    return [
        (resource_id, *get_period_bounds(period))
        for resource_id, period in _get_coverage_periods(r).items()
        if period
    ]


@per_subject
def observation_intervals(r):
    for o in r.find("Observation"):
        yield o["resource_id"], resolve_choice(o, "effective")[0], *get_period_bounds(
            r.interval(o, "effective")
        )


@per_subject
def allergy_onsets(r):
    return [
        (resource_id, *get_period_bounds(onset))
        for resource_id, onset in _get_intervals(
            r, "AllergyIntolerance", "onset"
        ).items()
    ]


@per_subject
def abated_conditions(r):
    return [
        (resource_id, *get_period_bounds(period))
        for resource_id, period in _get_intervals(r, "Condition", "abatement").items()
        if period
    ]


@per_subject
def prevalent_conditions(r):
    onsets = [r.interval(condition, "onset") for condition in r.find("Condition")]
    for onset, (resource_id, start, *_, end, end_state) in zip(
        onsets, condition_prevalence_periods(r)
    ):
        starts_by_period_end = onset and onset.start.lo <= YEAR_2019.end
        ends_on_or_after_period_start = (
            end_state == "unbounded"
            or end
            and end >= millis_to_timestamp(YEAR_2019.start)
        )
        yield resource_id, (
            None
            if start and end and start > end
            else all_of(starts_by_period_end, ends_on_or_after_period_start)
        )


@per_subject
def preexisting_conditions(r):
    onsets = _get_intervals(r, "Condition", "onset").items()
    return [
        [resource_id]
        for resource_id, onset in onsets
        if onset and onset.start.hi < YEAR_2019.start
    ]


@per_subject
def ldl_results_in_period(r):
    return [
        (o["resource_id"], earliest(issued))
        for o, issued in _get_ldl_results(r)
        if YEAR_2019.has_instant(issued)
    ]


@per_subject
def prescriptions_in_period(r):
    for m in r.find("MedicationRequest", intent="order"):
        if YEAR_2019.has_day(parse_time(m["authored_on"])):
            yield m["resource_id"], m["authored_on"]


@per_subject
def emergency_visits_ending_in_period(r):
    for e in r.find("Encounter", "ed-visit"):
        if visit(e) and YEAR_2019.has_instant(visit(e).end):
            yield e["resource_id"], *get_period_bounds(visit(e))


@per_subject
def coverages_in_force(r):
    return [
        [resource_id]
        for resource_id, period in _get_coverage_periods(r).items()
        if YEAR_2019.overlaps(period)
    ]


@per_subject
def recent_procedures(r):
    for resource_id, period in _get_intervals(
        r, "Procedure", "performed", status="completed"
    ).items():
        if (
            period
            and YEAR_2019.end - 730 * DAY_MS <= period.end.lo
            and period.end.hi <= YEAR_2019.end
        ):
            yield resource_id, millis_to_timestamp(period.end.hi)


@per_subject
def bed_time_in_period(r):
    for e in r.find("Encounter", "inpatient"):
        for start, end, _ in merge_periods([visit(e)], YEAR_2019):
            yield e["resource_id"], millis_to_timestamp(start), millis_to_timestamp(end)


@per_subject
def follow_up_windows(r):
    for stay in r.inpatient_stays():
        end = visit(stay).end
        month_ms = (add_months(end.day, 1) - end.day).days * DAY_MS
        yield stay["resource_id"], millis_to_timestamp(end.lo), millis_to_timestamp(
            end.hi + month_ms
        )


@per_subject
def encounter_midnights(r):
    return [
        (e["resource_id"], visit(e) and _offset_from_midnight(visit(e).start))
        for e in r.find("Encounter")
    ]


@per_subject
def encounter_lengths(r):
    return [
        (e["resource_id"], visit(e) and visit(e).length) for e in r.find("Encounter")
    ]


@per_patient
def ages_at_period_start(r):
    ages = get_possible_ages(r.birth, YEAR_2019.opening)
    return min(ages, default=None), max(ages, default=None)


@per_subject
def order_response_windows(r):
    for order in r.find("ServiceRequest", intent="order"):
        authored_on = parse_time(order["authored_on"])
        yield order["resource_id"], _offset_from_midnight(
            authored_on, 1
        ), _offset_from_midnight(authored_on, 2 * DAY_MS - 1)


@per_patient
def ever_tested_for_ldl(r):
    return [bool(_get_ldl_results(r))]


@per_subject
def ages_at_dementia_dispenses(r):
    for d in r.find("MedicationDispense", "dementia-medication"):
        ages = get_possible_ages(r.birth, parse_time(d["performed_date_time"]))
        yield d["resource_id"], ages[0] if len(ages) == 1 else None


@per_subject
def statin_orders_despite_allergy(r):
    onsets = [onset for a in r.statin_allergies() if (onset := r.interval(a, "onset"))]
    for order in r.statin_orders():
        if order.time and any(onset.start.hi <= order.time.lo for onset in onsets):
            yield order.resource["resource_id"], order.not_given


@per_subject
def hpv_tests_with_pap(r):
    pap_times = [test.taken.start for test in r.pap_tests() if test.taken]
    for o in r.reported("hpv-test"):
        hpv_period = r.interval(o, "effective")
        has_cotest = hpv_period and any(
            max(hpv_period.start.hi - p.lo, p.hi - hpv_period.start.lo) <= DAY_MS
            for p in pap_times
        )
        yield o["resource_id"], bool(has_cotest)


@per_subject
def stays_with_procedure(r):
    procedure_periods = filter(
        None, _get_intervals(r, "Procedure", "performed", status="completed").values()
    )
    end_times = [period.end for period in procedure_periods]
    for stay in r.inpatient_stays():
        if any(
            map(
                MeasurementPeriod(visit(stay).start.day, visit(stay).end.day).has_day,
                end_times,
            )
        ):
            yield [stay["resource_id"]]


@per_subject
def ldl_before_statin_orders(r):
    for order in r.statin_orders():
        prior_results = [
            (t.lo, o["resource_id"], o["value_quantity"] or {})
            for o, t in _get_ldl_results(r)
            if t
            and order.time
            and order.time.hi - 30 * DAY_MS <= t.lo
            and t.hi <= order.time.lo
        ]
        _, latest_id, quantity = max(prior_results, default=(None, None, {}))
        yield order.resource["resource_id"], latest_id, *map(
            quantity.get, ("value", "unit")
        )


@per_subject
def devices_in_use(r):
    for statement in r.find("DeviceUseStatement"):
        device = r.named("Device", statement["device_reference"]) or {}
        yield statement["resource_id"], device.get("resource_id"), *get_first_coding(
            device.get("code")
        )


@per_subject
def accidental_diagnosis_matches(r):
    condition_ids = [condition["resource_id"] for condition in r.find("Condition")]
    return {
        (e["resource_id"], reference, condition_id)
        for e in r.find("Encounter")
        for reference in {d.get("reference") for d in entries(e["diagnoses"])} - {None}
        for condition_id in condition_ids
        if reference.endswith(condition_id) and tail(reference) != condition_id
    }


@whole
def admissions_by_diagnosis(data):
    lengths_by_diagnosis = defaultdict(list)
    for r in data.subjects:
        for stay in r.inpatient_stays():
            lengths_by_diagnosis[
                get_first_coding((r.principal(stay)[1] or {}).get("code"))
            ].append(visit(stay).length)
    return [
        (*coding, len(lengths), sum(lengths))
        for coding, lengths in lengths_by_diagnosis.items()
    ]


@per_subject
def referenced_statins(r):
    for m in r.find("MedicationRequest", status="active completed", intent="order"):
        medication = r.named("Medication", m["medication_reference"]) or {}
        is_home_medication = has(
            m["category"], "request-category", "community", "discharge"
        )
        if (
            is_home_medication
            and m["code"] is None
            and r.in_set(medication.get("code"), "statin")
        ):
            yield [m["resource_id"]]


@per_subject
def condition_provenance(r):
    for condition_id in (condition["resource_id"] for condition in r.find("Condition")):
        provenance_ids = [
            p["resource_id"]
            for p in r.find("Provenance")
            if condition_id in map(tail, p["targets"] or [])
        ]
        yield condition_id, len(provenance_ids), (
            provenance_ids[0] if len(provenance_ids) == 1 else None
        )


@per_patient
def visit_counts(r):
    return [len(r.qualifying_visits())]


@per_subject
def peak_glucose_per_stay(r):
    readings = [
        (period, o["value_quantity"]["value"])
        for o in r.find("Observation", "glucose", status="final amended")
        if (period := r.interval(o, "effective"))
        and (o["value_quantity"] or {}).get("unit") == "mg/dL"
    ]
    for stay in r.inpatient_stays():
        start, end = visit(stay)
        stay_values = {
            value
            for p, value in readings
            if start.hi <= p.start.lo and p.end.hi <= end.lo
        }
        yield stay["resource_id"], max(stay_values - {None}, default=None)


@per_subject
def enrollment_spells(r):
    return [
        (millis_to_timestamp(start), millis_to_timestamp(end), n)
        for start, end, n in merge_periods(_get_coverage_periods(r).values(), YEAR_2019)
    ]


@per_patient
def enrolled_days(r):
    merged_periods = merge_periods(_get_coverage_periods(r).values(), YEAR_2019)
    return [
        (
            sum((end - start) // DAY_MS for start, end, _ in merged_periods)
            if merged_periods
            else None
        )
    ]


@per_subject
def year_end_coverage(r):
    coverage_ids = [
        resource_id
        for resource_id, p in _get_coverage_periods(r).items()
        if p and p.start.hi <= YEAR_2019.end <= p.end.lo
    ]
    return (
        [(len(coverage_ids), coverage_ids[0] if len(coverage_ids) == 1 else None)]
        if coverage_ids
        else []
    )


@per_subject
def last_encounters(r):
    encounter_ends = [
        (end, e["resource_id"])
        for e in r.find("Encounter")
        if (end := get_period_bounds(visit(e))[1])
    ]
    return [max(encounter_ends)[::-1]] if encounter_ends else []


@per_subject
def first_locations(r):
    for e in r.find("Encounter"):
        location_starts = [
            (start, index, entry.get("reference"))
            for index, entry in enumerate(entries(e["locations"]))
            if (start := get_period_bounds(parse_period(entry.get("period")))[0])
        ]
        if location_starts:
            yield e["resource_id"], *min(location_starts)


@per_subject
def unplanned_visits(r):
    valueset_names = "ed-visit ed-care observation-services observation-care"
    return [[e["resource_id"]] for e in r.find("Encounter", valueset_names)]


@per_subject
def hospice_evidence(r):
    orders = r.find("ServiceRequest", "hospice-care", intent="order")
    for resource in (
        r.to_hospice()
        + orders
        + r.find("Procedure", "hospice-care", status="completed")
    ):
        times = (resource.get("visit_period") or {}).get("end"), resource.get(
            "authored_on"
        )
        yield resource["resource_id"], resource["resource_type"], *times, resource.get(
            "performed_date_time"
        )


@whole
def location_references(data):
    encounters = [e for r in data.subjects for e in r.find("Encounter")]
    references = [
        entry.get("reference") for e in encounters for entry in entries(e["locations"])
    ]
    counts = Counter((tail(ref), style(ref)) for ref in references if ref is not None)
    return [(*key, count) for key, count in counts.items()]


@per_subject
def care_program_members(r):
    return (
        [[e["value_string"]] for e in r.extensions("quality/care-program")]
        if r.patient
        else []
    )


@whole
def patients_by_birth_place(data):
    patient_extensions = (r.extensions("base/birth-place") for r in data.patients)
    birth_places = (
        extensions[0]["value_string"] if len(extensions) == 1 else None
        for extensions in patient_extensions
    )
    return Counter(birth_places).items()


@per_subject
def encounter_type_codings(r):
    for e in r.find("Encounter"):
        for index, coding in enumerate(codings(e["encounter_type"])):
            yield e["resource_id"], index, *coding
