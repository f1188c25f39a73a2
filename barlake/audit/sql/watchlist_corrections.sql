WITH alphabet AS (
    SELECT string_agg(chr(code::INT + 65248), '' ORDER BY code) AS wide,
           string_agg(lower(chr(code::INT)), '' ORDER BY code) AS narrow
    FROM range(33, 127) codes(code)
), keys AS (
    SELECT wide || chr(12288) || 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS given,
           narrow || ' abcdefghijklmnopqrstuvwxyz' AS loose
    FROM alphabet
), known AS (
    SELECT DISTINCT ticker, translate(ticker, given, loose) AS key FROM bar_history, keys
), entries AS (
    SELECT ticker AS entry, count(DISTINCT list_id) AS lists
    FROM watchlists
    WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM known)
    GROUP BY ticker
), parts AS (
    SELECT DISTINCT entry, lists,
        regexp_replace(piece, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g') AS part
    FROM (SELECT *, unnest(string_split_regex(entry, '[,，]')) AS piece FROM entries)
)
SELECT entry, lists, part,
       coalesce(
           min(ticker) FILTER (ticker = part), CASE WHEN count(ticker) = 1 THEN min(ticker) END
       ) AS suggestion
FROM parts
CROSS JOIN keys
LEFT JOIN known ON known.key = translate(part, given, loose)
GROUP BY entry, lists, part
