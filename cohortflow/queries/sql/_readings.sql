-- Common table expressions that read the raw tables: value sets, times and intervals.
documents(document) AS (
    SELECT CASE WHEN json_valid(json_text) THEN json_text::JSON END FROM valueset_files
    UNION ALL
    SELECT unnest(json_extract(document, '$.entry[*].resource'))
    FROM documents
    WHERE (document ->> 'resourceType') = 'Bundle'
),
includes AS (
    SELECT document ->> 'url' AS url, unnest(json_extract(document, '$.compose.include[*]')) AS part
    FROM documents
    WHERE (document ->> 'resourceType') = 'ValueSet'
),
codes AS (
    SELECT DISTINCT
        url,
        replace(url, 'http://terms.example/vs/', '') AS set_name,
        part ->> 'system' AS code_system,
        unnest(json_extract_string(part, '$.concept[*].code')) AS listed_code
    FROM includes
    WHERE url IS NOT NULL
),
concepts(source_table, resource_type, subject_key, resource_id, role, concept) AS (
    SELECT 'encounters', 'Encounter', subject_key, resource_id, 'main', unnest(encounter_type)
    FROM encounters
    UNION ALL
    SELECT 'encounters', 'Encounter', subject_key, resource_id, 'discharge', discharge_disposition
    FROM encounters
    UNION ALL
    SELECT 'observations', 'Observation', subject_key, resource_id, 'main', code FROM observations
    UNION ALL
    SELECT 'conditions', 'Condition', subject_key, resource_id, 'main', code FROM conditions
    UNION ALL
    SELECT 'conditions', 'Condition', subject_key, resource_id, 'status', clinical_status
    FROM conditions
    UNION ALL
    SELECT 'allergies', 'AllergyIntolerance', subject_key, resource_id,
        unnest(['main', 'status', 'verification']),
        unnest([code, clinical_status, verification_status])
    FROM allergies
    UNION ALL
    SELECT 'care_events', resource_type, subject_key, resource_id, 'main', code FROM care_events
    UNION ALL
    SELECT 'care_requests', resource_type, subject_key, resource_id, 'main', code FROM care_requests
    UNION ALL
    SELECT 'care_requests', resource_type, subject_key, resource_id, 'category', unnest(category)
    FROM care_requests
    UNION ALL
    SELECT 'care_requests', resource_type, subject_key, resource_id, 'reason', unnest(reason_code)
    FROM care_requests
    UNION ALL
    SELECT 'coverages', 'Coverage', subject_key, resource_id, 'main', payer_type FROM coverages
),
codings AS (
    SELECT *
    FROM (SELECT * EXCLUDE (concept), unnest(concept.coding) AS coding FROM concepts)
    LEFT JOIN codes ON coding.system = code_system AND coding.code = listed_code
),
-- Per resource: the sets of its main concept, of its other concepts, and its literal codes.
coded AS (
    SELECT resource_type, subject_key, resource_id,
        coalesce(list(set_name) FILTER (role = 'main'), []) AS main_sets,
        coalesce(list(set_name) FILTER (role IN ('discharge', 'reason')), []) AS other_sets,
        list(role || ' ' || replace(coding.system, 'http://terms.example/cs/', '') || '|' || coding.code)
            AS literals
    FROM codings
    GROUP BY ALL
),
resources AS (
    SELECT *
    FROM (
        SELECT DISTINCT 'Encounter' AS resource_type, *, visit_period AS period FROM encounters
        UNION ALL BY NAME
        SELECT DISTINCT 'Observation' AS resource_type, *, effective_period AS period,
            coalesce(effective_date_time, IF(effective_period IS NULL, effective_instant, NULL)) AS lone
        FROM observations
        UNION ALL BY NAME
        SELECT DISTINCT *, onset_date_time AS lone, onset_period AS period,
            coalesce(onset_age, onset_range.low) AS low, coalesce(onset_age, onset_range.high) AS high
        FROM (
            SELECT 'Condition' AS resource_type, * FROM conditions
            UNION ALL BY NAME
            SELECT 'AllergyIntolerance' AS resource_type, * FROM allergies
        )
        UNION ALL BY NAME
        SELECT DISTINCT *, performed_date_time AS lone, performed_period AS period,
            coalesce(performed_age, performed_range.low) AS low,
            coalesce(performed_age, performed_range.high) AS high
        FROM care_events
        UNION ALL BY NAME
        SELECT DISTINCT *, authored_on AS lone FROM care_requests
    )
    LEFT JOIN coded USING (resource_type, subject_key, resource_id)
),
texts(written) AS (
    SELECT unnest([lone, period.start, period.end, issued]) FROM resources
    UNION
    SELECT birth_date FROM patients
),
clocks AS (
    SELECT written,
        try_cast(regexp_extract(written, '^.{19}(\.\d{1,3})?|^.{0,10}$')
            || CASE length(written) WHEN 4 THEN '-01-01' WHEN 7 THEN '-01' ELSE '' END
            AS TIMESTAMP) AS clock,
        CASE length(written)
            WHEN 4 THEN INTERVAL 1 YEAR WHEN 7 THEN INTERVAL 1 MONTH WHEN 10 THEN INTERVAL 1 DAY
            ELSE INTERVAL 1 MILLISECOND
        END AS extent,
        regexp_extract(written, '([+-])(\d\d):(\d\d)$', ['sign', 'hh', 'mm']) AS zone,
        to_minutes(IF(zone['sign'] = '-', -1, 1)
            * coalesce(try_cast(zone['hh'] AS INT) * 60 + try_cast(zone['mm'] AS INT), 0)) AS east
    FROM texts
    WHERE written NOT LIKE '0000%' AND regexp_full_match(written,
        '\d{4}(-\d\d(-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
        || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?)?)?)?')
),
times AS (
    SELECT written, {
        lo: clock - east,
        hi: clock + extent - INTERVAL 1 MILLISECOND - east,
        first_day: clock::DATE,
        last_day: (clock + extent - INTERVAL 1 MILLISECOND)::DATE
    } AS moment
    FROM clocks
    WHERE clock IS NOT NULL
),
people AS (
    SELECT patients.*, moment AS birth FROM patients LEFT JOIN times ON written = birth_date
),
age_units(unit, step) AS (
    SELECT unnest(['a', 'year', 'years']), INTERVAL 1 YEAR
    UNION ALL SELECT unnest(['mo', 'month', 'months']), INTERVAL 1 MONTH
    UNION ALL SELECT unnest(['wk', 'week', 'weeks']), INTERVAL 7 DAY
    UNION ALL SELECT unnest(['d', 'day', 'days']), INTERVAL 1 DAY
),
age_spans AS (
    SELECT resource_type, subject_key, resource_id,
        try(birth.first_day + a.step * floor(low.value)::INT) AS aged_from,
        try(birth.first_day + b.step * floor(high.value)::INT + INTERVAL 1 YEAR)
            - INTERVAL 1 MILLISECOND AS aged_to
    FROM resources
    JOIN people USING (subject_key)
    JOIN age_units a ON a.unit = low.unit
    JOIN age_units b ON b.unit = high.unit
    WHERE lone IS NULL AND period IS NULL AND birth.first_day = birth.last_day
        AND low.value >= 0 AND high.value >= 0 AND aged_from <= aged_to AND year(aged_to) <= 9999
),
-- Every resource once, with the two moments `s` and `e` of its interval if it has one.
timed AS (
    SELECT resources.*, birth, issue.moment AS issue,
        aged_from IS NOT NULL OR (coalesce(a.moment, b.moment) IS NOT NULL
            AND (a.moment.lo > b.moment.hi) IS NOT TRUE) AS has_interval,
        coalesce(aged_from, '-infinity') AS f,
        coalesce(aged_to, 'infinity') AS t,
        IF(has_interval, coalesce(a.moment, {lo: f, hi: f, first_day: f::DATE, last_day: f::DATE}), NULL) AS s,
        IF(has_interval, coalesce(b.moment, {lo: t, hi: t, first_day: t::DATE, last_day: t::DATE}), NULL) AS e,
        IF(isfinite(s['lo']), s['lo'], NULL) AS start_at,
        IF(isfinite(e['hi']), e['hi'], NULL) AS end_at
    FROM resources
    LEFT JOIN age_spans USING (resource_type, subject_key, resource_id)
    LEFT JOIN (SELECT subject_key, birth FROM people) USING (subject_key)
    LEFT JOIN times a ON a.written = coalesce(lone, period.start)
    LEFT JOIN times b ON b.written = coalesce(lone, period.end)
    LEFT JOIN times issue ON issue.written = issued
)
