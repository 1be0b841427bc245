WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_no, start, md5(array_to_string(words[start:start + 34], ' ')) AS wording
    FROM (SELECT row_no, words, unnest(range(1, len(words) - 33)) AS start FROM texts)
), removed AS (
    SELECT DISTINCT row_no, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY wording) > 1)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
