WITH needed AS (
    SELECT unnest(labels) AS name, generate_subscripts(labels, 1) AS place
    FROM (SELECT ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'] AS labels)
), found AS (
    SELECT reply_id, name, place, len(dates) AS days,
           coalesce(list_filter(quotes, lambda quote: quote.label = name), []) AS entries
    FROM provider_replies, needed
), faults AS (
    SELECT reply_id,
           arg_min(name, place) FILTER (len(entries) = 0) AS missing,
           arg_min(name, place) FILTER (len(entries) > 1) AS repeated,
           arg_min(name, place) FILTER (len(entries[1].series) IS DISTINCT FROM days) AS ragged
    FROM found
    GROUP BY reply_id
), screened AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN 'provider_error'
                WHEN dates IS NULL OR list_count(dates) < len(dates) THEN 'bad_dates'
                WHEN missing IS NOT NULL THEN 'missing_field'
                WHEN repeated IS NOT NULL THEN 'repeated_field'
                WHEN ragged IS NOT NULL THEN 'ragged_field' END AS reason,
           CASE WHEN reason LIKE '%field' THEN coalesce(missing, repeated, ragged) END AS field
    FROM provider_replies JOIN faults USING (reply_id)
)
SELECT reply_id, ticker, as_of, reason, field,
       EXISTS (
           SELECT 1 FROM screened good
           WHERE good.reason IS NULL AND good.reply_id > bad.reply_id
             AND good.ticker = bad.ticker AND good.as_of = bad.as_of
       ) AS recovered
FROM screened bad
WHERE reason IS NOT NULL
