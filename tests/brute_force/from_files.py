"""Expected rows for each query over raw files, with JSON columns as parsed values."""

from collections import defaultdict

from tests.brute_force.expected import whole
from tests.brute_force.from_tables import screening_measure
from tests.brute_force.record import YEAR_2019, merge_periods, visit
from tests.brute_force.values import (
    get_period_bounds,
    resolve_choice,
    earliest,
    get_first_coding,
    parse_time,
    millis_to_timestamp,
)


def _get_latest_file(files):
    return max(files, key=lambda file: (file.modified_at, file.file_path))


def _group_files_by_patient(data):
    groups = defaultdict(list)
    for file in data.charts:
        if file.patient_id is not None:
            groups[file.sender, file.patient_id].append(file)
    return groups


def _get_json_id(resource):
    return resource.get("id") if isinstance(resource.get("id"), str) else None


@whole
def load_valuesets(data):
    groups = defaultdict(list)
    for *key, display, path in data.valueset_entries:
        groups[tuple(key)].append((display, path))
    for key, entries in groups.items():
        display = min((text for text, _ in entries if text is not None), default=None)
        yield *key, display, len({path for _, path in entries})


@whole
def validate_bundles(data):
    for f in data.files:
        if f.root is None:
            yield f.file_path, "unreadable", None, None, None, None, None
        else:
            outcome = {0: "no_patient", 1: "ok"}.get(f.patient_count, "many_patients")
            counts = len(f.entries), f.patient_count, f.patient_id, len(f.chart)
            yield f.file_path, outcome, f.root["resourceType"] == "Bundle", *counts


@whole
def flatten_bundles(data):
    for f in data.files:
        for position, (depth, url, resource) in enumerate(f.entries):
            header = resource["resourceType"], _get_json_id(resource), url
            yield f.file_path, position, depth, *header, f.patient_id, position in f.chart, resource


@whole
def normalize_bundles(data):
    for f in (file for file in data.files if file.root is not None):
        keys = ",".join(
            f"{r['resourceType']}/{_get_json_id(r) or ''}" for _, _, r in f.entries
        )
        flat_entries = [
            ({} if url is None else {"fullUrl": url}) | {"resource": r}
            for _, url, r in f.entries
        ]
        bundle = {"resourceType": "Bundle", "type": "document", "entry": flat_entries}
        yield f.file_path, len(flat_entries), keys, bundle


@whole
def land_resource_tables(data):
    for f in data.charts:
        for position, row in f.chart.items():
            first_type = (row.get("encounter_type") or [None])[0]
            concept = row.get("code") or row.get("payer_type") or first_type
            start = earliest(parse_time(row.get("authored_on")))
            for choice in ("visit", "cover", "effective", "onset", "performed"):
                if resolve_choice(row, choice)[0] != "none":
                    start = get_period_bounds(f.record.interval(row, choice))[0]
            resource_fields = row["resource_type"], row["resource_id"], row["status"]
            yield f.file_path, position, f.patient_id, *resource_fields, get_first_coding(
                concept
            )[
                1
            ], start


@whole
def screening_measure_job(data):
    return [
        (f.file_path, f.patient_id, *screening_measure(f.record)) for f in data.charts
    ]


@whole
def statin_measure_job(data):
    return [(f.file_path, f.patient_id, *f.record.statin_counts()) for f in data.charts]


@whole
def frailty_measure_job(data):
    def to_iso(millis):
        return (
            millis_to_timestamp(millis)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )

    for f in data.charts:
        record, care_days = f.record, f.record.care_days()
        illness_positions = [
            str(c["order"]) for c in record.find("Condition", "advanced-illness")
        ]
        stays = record.find("Encounter", "residential-care nursing-facility")
        clipped_periods = {
            f"{to_iso(start)}/{to_iso(end)}"
            for stay in stays
            for start, end, _ in merge_periods([visit(stay)], YEAR_2019)
        }
        *counts, _, over_80, under_80 = record.frailty_exclusions()
        evidence_fields = (
            len(illness_positions),
            ",".join(illness_positions),
            ",".join(sorted(clipped_periods)),
        )
        care_fields = care_days, None if care_days is None else care_days > 90
        yield f.file_path, f.patient_id, *evidence_fields, *counts, over_80, under_80, *care_fields


@whole
def file_evaluation_errors(data):
    for f in data.charts:
        for row, error in f.record.errors():
            resource_key = row["resource_type"], row["resource_id"]
            yield f.file_path, row["order"], f.patient_id, *resource_key, error


@whole
def multi_measure_job(data):
    for f in data.charts:
        record = f.record
        stay_counts = len(record.statin_stays()), sum(
            stay.numerator for stay in record.statin_stays()
        )
        frailty_fields = record.frailty_exclusions()[5], record.care_days()
        yield f.file_path, f.patient_id, record.screening().outcome, *stay_counts, *frailty_fields


@whole
def screening_rate_by_sender(data):
    latest_files = [
        _get_latest_file(files) for files in _group_files_by_patient(data).values()
    ]
    for sender in {file.sender for file in data.files}:
        rejected_flags = [
            file.record is None for file in data.files if file.sender == sender
        ]
        outcomes = [
            file.record.screening().outcome
            for file in latest_files
            if file.sender == sender
        ]
        screened = outcomes.count("screened")
        eligible = screened + outcomes.count("gap")
        rate = screened / eligible if eligible else None
        yield sender, len(rejected_flags), sum(rejected_flags), len(
            outcomes
        ), eligible, screened, rate


@whole
def upsert_screening_results(data):
    for key, files in _group_files_by_patient(data).items():
        f = _get_latest_file(files)
        screening = f.record.screening()
        yield *key, f.file_path, f.modified_at, *screening.flags, len(screening.paps)


@whole
def upsert_resource_store(data):
    for key, files in _group_files_by_patient(data).items():
        latest_resources = {
            (row["resource_type"], row["resource_id"]): (f, row)
            for f in sorted(files, key=lambda file: (file.modified_at, file.file_path))
            for row in f.chart.values()
            if row["resource_id"] is not None
        }
        for resource_key, (f, row) in latest_resources.items():
            yield *key, *resource_key, f.file_path, f.modified_at, row["status"], row[
                "json"
            ]


@whole
def stream_bundle_ingest(data):
    groups = defaultdict(list)
    for f in data.charts:
        for row in f.chart.values():
            groups[f.sender, f.modified_at.date(), row["resource_type"]].append(
                f.file_path
            )
    return [(*key, len(paths), len(set(paths))) for key, paths in groups.items()]


@whole
def stream_screening_results(data):
    for f in data.charts:
        screening = f.record.screening()
        counts = len(screening.paps), len(screening.cotests)
        yield f.file_path, f.sender, f.modified_at, f.patient_id, *screening.flags, *counts
