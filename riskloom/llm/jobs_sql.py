"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

from riskloom.llm.line_dedup import MIN_SITES

BOILERPLATE_REMOVAL = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= {MIN_SITES} AS is_cut
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
)
SELECT doc_id,
       IF(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_cut), ''), NULL) AS text,
       count(line) AS n_lines, count(*) FILTER (is_cut) AS n_removed_lines
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
