SELECT traded_at::DATE AS date, venue, count(*) AS trades,
       count(*) FILTER (delay > 60000000) AS late,
       count(*) FILTER (delay > 60000000) / count(*) AS ratio,
       count(*) FILTER (received_at::DATE > traded_at::DATE) AS next_day,
       max(delay) AS max_delay_us
FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(traded_at) AS delay FROM ticks)
GROUP BY 1, 2
