WITH sizes AS (
    SELECT doc_id, source, len(words) AS size FROM document_words
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
), levels AS (
    -- The words per unit of weight if all sources that fill up sooner are full. The true level is the highest.
    SELECT *, (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
              / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM weighted WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT source, source_size, least(weight * max(level) OVER (), 3 * source_size)::DOUBLE AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sizes JOIN targets ON sizes.source IS NOT DISTINCT FROM targets.source
