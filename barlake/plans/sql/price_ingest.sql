WITH answers AS (
    SELECT * FROM provider_replies
    WHERE ticker IN (SELECT ticker FROM watchlists)
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY ticker, as_of)
), needed AS (
    SELECT unnest(labels) AS name, generate_subscripts(labels, 1) AS place
    FROM (SELECT ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'] AS labels)
), found AS (
    SELECT reply_id, name, place, len(dates) AS days,
           coalesce(list_filter(quotes, lambda quote: quote.label = name), []) AS entries
    FROM answers, needed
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
    FROM answers JOIN faults USING (reply_id)
), positions AS (
    SELECT reply_id, ticker, as_of, generate_subscripts(dates, 1) AS place,
           unnest(dates)::DATE AS day,
           unnest(list_filter(quotes, lambda quote: quote.label = 'Open')[1].series) AS open,
           unnest(list_filter(quotes, lambda quote: quote.label = 'High')[1].series) AS high,
           unnest(list_filter(quotes, lambda quote: quote.label = 'Low')[1].series) AS low,
           unnest(list_filter(quotes, lambda quote: quote.label = 'Close')[1].series) AS close,
           unnest(list_filter(quotes, lambda quote: quote.label = 'Adj Close')[1].series)
               AS adj_close,
           unnest(list_filter(quotes, lambda quote: quote.label = 'Volume')[1].series) AS volume
    FROM screened
    WHERE reason IS NULL
), bars AS (
    SELECT reply_id, ticker, as_of, place, day,
           CASE WHEN isfinite(open) THEN open END AS open,
           CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low,
           CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
           TRY_CAST(trunc(volume) AS BIGINT) AS volume
    FROM positions
)
SELECT strftime(day, '%Y-%m-%d') AS date, ticker, adj_close AS close,
       open * (adj_close / nullif(close, 0)) AS open,
       high * (adj_close / nullif(close, 0)) AS high,
       low * (adj_close / nullif(close, 0)) AS low, volume
FROM bars
WHERE day > as_of - INTERVAL 1 MONTH AND day <= as_of
