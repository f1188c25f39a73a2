WITH RECURSIVE successors AS (
    SELECT this.change_id, later.change_id AS successor
    FROM symbol_changes this
    JOIN symbol_changes later
        ON later.old_ticker = this.new_ticker AND later.changed_on > this.changed_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY this.change_id ORDER BY later.changed_on, later.change_id DESC
    )
), walks AS (
    SELECT change_id, change_id AS reached FROM symbol_changes
    UNION ALL
    SELECT walks.change_id, successor FROM walks JOIN successors ON successors.change_id = reached
), ends AS (
    SELECT walks.change_id, new_ticker AS destination
    FROM walks JOIN symbol_changes final ON final.change_id = reached
    WHERE reached NOT IN (SELECT change_id FROM successors)
), first_changes AS (
    SELECT ticker, date, change_id
    FROM (SELECT DISTINCT ticker, date FROM stored_prices)
    JOIN symbol_changes ON old_ticker = ticker AND strftime(changed_on, '%Y-%m-%d') > date
    QUALIFY 1 = row_number() OVER (PARTITION BY ticker, date ORDER BY changed_on, change_id DESC)
)
SELECT date, coalesce(destination, stored_prices.ticker) AS ticker, close, open, high, low, volume,
       stored_prices.ticker AS original_ticker
FROM stored_prices LEFT JOIN first_changes USING (ticker, date) LEFT JOIN ends USING (change_id)
