WITH answered AS (
    SELECT * FROM provider_replies WHERE error IS NULL
), labels AS (
    SELECT reply_id, as_of, quote.label AS label,
           translate(quote.label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS field
    FROM (SELECT reply_id, as_of, unnest(quotes) AS quote FROM answered)
    WHERE quote.label IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY reply_id, field) AS times FROM labels
), totals AS (
    SELECT as_of, count(*) AS total FROM answered GROUP BY as_of
)
SELECT as_of, field, count(DISTINCT reply_id) AS replies, count(DISTINCT label) AS spellings,
       count(DISTINCT reply_id) FILTER (times > 1) AS clashes,
       total - count(DISTINCT reply_id) AS lacking
FROM counted JOIN totals USING (as_of)
GROUP BY as_of, field, total
