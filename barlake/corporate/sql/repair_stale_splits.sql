WITH newest AS (
    SELECT date, ticker, close, open, high, low, volume, load_id
    FROM landed_bars
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, date ORDER BY load_id DESC)
), notices AS (
    SELECT * FROM corporate_actions
    WHERE kind = 'split'
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, ex_date ORDER BY action_id DESC)
), scaled AS (
    SELECT newest.*,
           coalesce((
               SELECT product(ratio) FROM notices
               WHERE notices.ticker = newest.ticker AND isfinite(ratio) AND ratio > 0
                 AND ex_date > run.as_of AND ex_date <= (SELECT max(as_of) FROM load_runs)
           ), 1) AS factor
    FROM newest LEFT JOIN load_runs run USING (load_id)
)
SELECT date, ticker, close / factor AS close, open / factor AS open, high / factor AS high,
       low / factor AS low, volume, load_id, factor
FROM scaled
