WITH passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage
    FROM placed_words WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed
    FROM (SELECT * FROM passages QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1)
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed_words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
