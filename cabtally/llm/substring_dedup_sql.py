"""DuckDB SQL equivalent of `substring_dedup`. Assumes unique document ids."""

DEDUPLICATED_WORDS = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
), windows AS (
    SELECT doc_id, word_no, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(word_no, word_no + 12)) AS word_no, true AS gone
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, word_no)
GROUP BY doc_id
"""
