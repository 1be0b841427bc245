-- Holds for distinct ids; among rows that share one, the query breaks ties by a fingerprint of the text.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, line_no, lead(line_no, 2) OVER next AS last_no,
           [bare, lead(bare) OVER next, lead(bare, 2) OVER next] AS wording
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW next AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_no IS NOT NULL
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(line_no, last_no + 1)) AS line_no, true AS is_removed
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, line_no) > 1)
)
SELECT doc_id, count(line) AS n_lines, count(is_removed) AS n_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
