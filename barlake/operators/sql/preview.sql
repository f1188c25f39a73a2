SELECT (row_number() OVER (ORDER BY team NULLS FIRST, name NULLS FIRST, salary NULLS FIRST))::INT
           AS position,
       name, team, salary
FROM staff
QUALIFY position <= 20
