"""Reference DuckDB SQL over a `documents` view, used to validate selected corpus queries."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, position, line,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
widespread AS (
    SELECT content, true AS unwanted
    FROM (SELECT DISTINCT content, source FROM lines WHERE content != '')
    GROUP BY content
    HAVING count(*) >= 5
),
cleaned AS (
    SELECT doc_id,
        string_agg(line, chr(10) ORDER BY position) FILTER (unwanted IS NULL) AS rest,
        count(*) AS n_lines,
        count(unwanted) AS n_removed_lines
    FROM lines LEFT JOIN widespread USING (content)
    GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
