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
), chains AS (
    SELECT this.*, final.new_ticker AS current_ticker
    FROM walks
    JOIN symbol_changes this ON this.change_id = walks.change_id
    JOIN symbol_changes final ON final.change_id = reached
    WHERE reached NOT IN (SELECT change_id FROM successors)
), retired AS (
    SELECT * FROM chains
    WHERE old_ticker NOT IN (SELECT current_ticker FROM chains)
    QUALIFY 1 = row_number() OVER (PARTITION BY old_ticker ORDER BY changed_on DESC, change_id DESC)
)
SELECT list_id, slot, coalesce(current_ticker, ticker) AS ticker,
       old_ticker AS former_ticker, changed_on AS retired_on
FROM watchlists
LEFT JOIN retired ON old_ticker = ticker
