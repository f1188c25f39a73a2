SELECT grouping(team) = 1 AS is_total, team, count(*) AS headcount, count(salary) AS paid,
       sum(salary)::BIGINT AS total_salary, avg(salary) AS mean_salary,
       median(salary)::DOUBLE AS median_salary
FROM staff
GROUP BY ROLLUP (team)
