WITH RECURSIVE successors AS (
    SELECT this.change_id, later.change_id AS successor
    FROM symbol_changes this
    JOIN symbol_changes later
        ON later.old_ticker = this.new_ticker AND later.changed_on > this.changed_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY this.change_id ORDER BY later.changed_on, later.change_id DESC
    )
), walks AS (
    SELECT change_id, change_id AS reached, 1 AS hops FROM symbol_changes
    UNION ALL
    SELECT walks.change_id, successor, hops + 1
    FROM walks JOIN successors ON successors.change_id = reached
)
SELECT this.change_id, this.old_ticker, this.changed_on,
       final.new_ticker AS current_ticker, final.changed_on AS last_changed_on, hops
FROM walks
JOIN symbol_changes this ON this.change_id = walks.change_id
JOIN symbol_changes final ON final.change_id = reached
WHERE reached NOT IN (SELECT change_id FROM successors)
