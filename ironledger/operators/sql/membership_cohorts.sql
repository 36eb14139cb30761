WITH paid AS (SELECT user_id, date, expiry_date FROM paid_memberships WHERE date <= DATE '$as_of'),
members AS (SELECT user_id, date_trunc('month', min(date))::DATE AS cohort FROM paid GROUP BY user_id),
grid AS (
    SELECT cohort, members,
           unnest(generate_series(cohort::TIMESTAMP, TIMESTAMP '$as_of', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT cohort, count(*) AS members FROM members GROUP BY cohort)),
active AS (
    SELECT m.cohort, g.month, count(DISTINCT p.user_id) AS n
    FROM (SELECT DISTINCT month FROM grid) g
    JOIN paid p ON p.date <= last_day(g.month) AND p.expiry_date >= g.month AND p.expiry_date >= p.date
    JOIN members m ON m.user_id = p.user_id
    GROUP BY ALL)
SELECT g.cohort, datediff('month', g.cohort, g.month)::INT AS months_since, g.members,
       coalesce(a.n, 0) AS active_members, coalesce(a.n, 0) / g.members AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.month = g.month
