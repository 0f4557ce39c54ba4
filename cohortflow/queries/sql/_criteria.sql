-- Common table expressions for the criteria that several statements share.
visits AS (
    SELECT * FROM timed
    WHERE resource_type = 'Encounter' AND status = 'finished'
        AND list_has_any(main_sets, ['office-visit', 'wellness-visit', 'preventive-established',
            'preventive-initial', 'home-care'])
        AND year(s.first_day) = 2019 AND year(e.last_day) = 2019
),
population AS (
    SELECT subject_key,
        gender = 'female' AS is_female,
        CASE
            WHEN birth.first_day >= '1954-01-02' AND birth.last_day <= '1996-01-01' THEN true
            WHEN birth.last_day < '1954-01-02' OR birth.first_day > '1996-01-01' THEN false
        END AS age_in_range,
        has_visit,
        is_female AND age_in_range AND has_visit AS initial_population
    FROM (SELECT *, subject_key IN (SELECT subject_key FROM visits) AS has_visit FROM people)
),
exclusions AS (
    SELECT subject_key,
        count(*) FILTER (resource_type = 'Encounter' AND status = 'finished'
            AND 'inpatient' IN main_sets AND year(e.last_day) = 2019
            AND discharge_disposition.coding[1].system = 'http://terms.example/cs/clinical-ext'
            AND discharge_disposition.coding[1].code IN ('K7002', 'K7003')) > 0 AS by_discharge,
        count(*) FILTER (resource_type = 'ServiceRequest' AND intent = 'order'
            AND 'hospice-care' IN main_sets AND year(s.first_day) = 2019) > 0 AS by_order,
        count(*) FILTER (resource_type = 'Procedure' AND status = 'completed'
            AND 'hospice-care' IN main_sets
            AND s.hi < '2020-01-01' AND e.lo >= '2019-01-01') > 0 AS by_procedure,
        by_discharge OR by_order OR by_procedure AS has_hospice,
        count(*) FILTER (resource_type = 'Condition' AND s.hi < '2019-12-31 23:59:59.999'
            AND list_has_all(literals, ['main clinical-ext|K7001', 'status condition-clinical|active'])
        ) AS absent_cervix_count,
        count(*) FILTER (resource_type = 'Procedure' AND status = 'completed'
            AND 'hysterectomy' IN main_sets AND e.hi < '2019-12-31 23:59:59.999'
        ) AS hysterectomy_count,
        has_hospice OR absent_cervix_count + hysterectomy_count > 0 AS excluded
    FROM (SELECT subject_key FROM patients)
    LEFT JOIN timed USING (subject_key)
    GROUP BY subject_key
),
reported AS (
    SELECT * FROM timed
    WHERE resource_type = 'Observation'
        AND status IN ('final', 'amended', 'corrected', 'preliminary')
        AND (value_quantity IS NOT NULL OR value_concept IS NOT NULL
            OR value_string IS NOT NULL OR value_boolean IS NOT NULL)
),
paps AS (
    SELECT subject_key, resource_id, start_at, end_at,
        (e.lo >= '2016-12-31 23:59:59.999' AND e.hi < '2019-12-31 23:59:59.999') IS TRUE
            AS within_3_years,
        (e.lo >= '2014-12-31 23:59:59.999' AND e.hi < '2019-12-31 23:59:59.999'
            AND try_cast(strftime(s.first_day, '%Y%m%d') AS INT)
                - strftime(birth.last_day, '%Y%m%d')::INT >= 300000) IS TRUE AS within_5_years,
        start_at IS NOT NULL AND EXISTS (
            FROM reported hpv
            WHERE hpv.subject_key = pap.subject_key AND 'hpv-test' IN hpv.main_sets
                AND hpv.s.hi <= pap.s.lo + INTERVAL 24 HOUR
                AND hpv.s.lo >= pap.s.hi - INTERVAL 24 HOUR
        ) AS cotested
    FROM reported pap
    WHERE 'pap-test' IN main_sets
),
categories AS (
    SELECT DISTINCT subject_key, split_part(outer_one.url, '/', -1) AS kind,
        inner_one.value_coding.system AS code_system, inner_one.value_coding.version AS version,
        inner_one.value_coding.code AS code, inner_one.value_coding.display AS display
    FROM patients, unnest(extensions) AS a(outer_one), unnest(outer_one.extension) AS b(inner_one)
    WHERE outer_one.url IN
            ('http://profiles.example/core/race', 'http://profiles.example/core/ethnicity')
        AND inner_one.url IN ('ombCategory', 'detailed') AND inner_one.value_coding IS NOT NULL
),
short_stays AS (
    SELECT *, date_diff('day', s.first_day, e.last_day)::INT AS length_days
    FROM timed
    WHERE resource_type = 'Encounter' AND year(e.lo) = 2019 AND year(e.hi) = 2019
        AND s.first_day = s.last_day AND e.first_day = e.last_day AND length_days <= 120
),
inpatient AS (
    SELECT * FROM short_stays WHERE status = 'finished' AND 'inpatient' IN main_sets
),
-- Encounters whose end is a full time, and which can therefore hand over to another.
handing_over AS (
    SELECT * FROM timed WHERE resource_type = 'Encounter' AND e.lo = end_at
),
observed AS (
    SELECT stay.subject_key, stay.resource_id, earlier.resource_id AS observation_id,
        coalesce(earlier.s, stay.s) AS anchor
    FROM short_stays stay
    LEFT JOIN handing_over earlier ON earlier.subject_key = stay.subject_key
        AND 'observation-services' IN earlier.main_sets AND stay.s.lo = stay.s.hi
        AND earlier.end_at BETWEEN stay.s.lo - INTERVAL 1 HOUR AND stay.s.lo
    QUALIFY row_number() OVER (
        PARTITION BY stay.subject_key, stay.resource_id
        ORDER BY earlier.end_at DESC, earlier.resource_id DESC) = 1
),
extended AS (
    SELECT stay.subject_key, stay.resource_id, observation_id, earlier.resource_id AS ed_id,
        coalesce(earlier.s, anchor) AS arrival
    FROM observed stay
    LEFT JOIN handing_over earlier ON earlier.subject_key = stay.subject_key
        AND 'ed-visit' IN earlier.main_sets AND anchor.lo = anchor.hi
        AND earlier.end_at BETWEEN anchor.lo - INTERVAL 1 HOUR AND anchor.lo
    QUALIFY row_number() OVER (
        PARTITION BY stay.subject_key, stay.resource_id
        ORDER BY earlier.end_at DESC, earlier.resource_id DESC) = 1
),
strokes AS (
    SELECT stay.*, cause.resource_id AS condition_id,
        list_contains(cause.main_sets, 'ischemic-stroke') AS ischemic,
        list_contains(cause.main_sets, 'hemorrhagic-stroke') AS hemorrhagic,
        (strftime(stay.s.first_day, '%Y%m%d')::INT
            - strftime(stay.birth.last_day, '%Y%m%d')::INT >= 180000) IS TRUE AS adult
    FROM (SELECT *, [d.reference FOR d IN diagnoses IF d.rank = 1] AS principal FROM short_stays) stay
    JOIN coded cause ON cause.resource_type = 'Condition' AND cause.subject_key = stay.subject_key
        AND cause.resource_id = split_part(principal[1], '/', -1)
    WHERE 'non-elective-inpatient' IN stay.main_sets AND len(principal) = 1
        AND (ischemic OR hemorrhagic)
),
prescriptions AS (
    SELECT *, do_not_perform IS TRUE AND status = 'completed'
        AND list_has_any(other_sets, ['medical-reason', 'patient-refusal']) AS not_given
    FROM timed
    WHERE resource_type = 'MedicationRequest' AND 'statin' IN main_sets AND intent = 'order'
        AND status IN ('active', 'completed')
        AND list_has_any(literals,
            ['category request-category|community', 'category request-category|discharge'])
),
intolerances AS (
    SELECT *, list_contains(literals, 'verification allergy-verification|confirmed') AS confirmed
    FROM timed
    WHERE resource_type = 'AllergyIntolerance' AND 'statin-allergen' IN main_sets
        AND (clinical_status IS NULL OR 'status allergy-clinical|active' IN literals)
        AND (confirmed OR 'verification allergy-verification|unconfirmed' IN literals)
),
comfort AS (
    SELECT subject_key, resource_type, resource_id, IF(lone IS NULL, NULL, s) AS occurred
    FROM timed
    WHERE 'comfort-measures' IN main_sets AND (resource_type = 'ServiceRequest' AND intent = 'order'
        OR resource_type = 'Procedure' AND status = 'completed')
),
assessed AS (
    SELECT stay.*,
        list_has_any(other_sets, ['acute-transfer', 'left-against-advice', 'expired',
            'home-hospice', 'facility-hospice']) AS by_disposition,
        EXISTS (
            FROM comfort c WHERE c.subject_key = stay.subject_key
                AND c.occurred.lo >= arrival.hi AND c.occurred.hi <= stay.e.lo
        ) AS by_comfort,
        EXISTS (
            FROM intolerances a WHERE a.subject_key = stay.subject_key AND a.s.hi <= stay.e.lo
        ) AS by_allergy,
        ordered.*, ldl.*, (max_ldl < 70) IS TRUE AS low_ldl
    FROM strokes stay
    JOIN extended USING (subject_key, resource_id),
    LATERAL (
        SELECT count(*) > 0 AS numerator, count(*) FILTER (p.not_given) > 0 AS by_not_given
        FROM prescriptions p
        WHERE p.subject_key = stay.subject_key
            AND p.s.first_day >= stay.s.first_day AND p.s.last_day <= stay.e.last_day
    ) ordered,
    LATERAL (
        SELECT count(o.value_quantity.value) AS ldl_count, max(o.value_quantity.value) AS max_ldl
        FROM timed o
        WHERE o.subject_key = stay.subject_key AND 'ldl' IN o.main_sets
            AND o.status IN ('final', 'amended') AND o.value_quantity.unit = 'mg/dL'
            AND o.issue.lo >= stay.s.hi - INTERVAL 720 HOUR AND o.issue.hi <= stay.e.lo
    ) ldl
    WHERE adult AND ischemic
)
