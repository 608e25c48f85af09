-- Paths are lower-cased with Unicode default case mapping, which DuckDB's lower() lacks for
-- two cases: capital dotted I gives i + combining dot, and a word-final capital sigma gives final sigma.
WITH lowered AS (SELECT page_path, lower(regexp_replace(regexp_replace(page_path, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS lower_path FROM raw_events WHERE page_path IS NOT NULL)
SELECT lower_path, count(DISTINCT page_path) AS spellings, count(*) AS "rows", count_if(coalesce(page_path <> lower_path, false)) AS upper_rows
FROM lowered GROUP BY lower_path HAVING count(DISTINCT page_path) >= 2
