"""DuckDB SQL equivalent of `line_dedup`. Assumes unique document ids."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines WHERE bare <> ''
), windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER page AS last_no,
           [bare, lead(bare) OVER page, lead(bare, 2) OVER page] AS three
    FROM filled WINDOW page AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_no IS NOT NULL
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(line_no, last_no)) AS line_no, true AS gone
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY three ORDER BY doc_id, line_no) > 1)
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (gone IS NULL), ''), NULL) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, line_no)
GROUP BY doc_id
"""
