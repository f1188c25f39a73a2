SELECT count(*) AS samples,
       count(*) FILTER (shares BETWEEN 1 AND 99) AS hits,
       hits / nullif(samples, 0) AS ratio
FROM ticks
