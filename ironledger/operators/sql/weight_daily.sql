WITH d AS (
  SELECT user_id, date, arg_max(weight, id) AS weight FROM user_weight
  WHERE date BETWEEN DATE '$first' AND DATE '$last' GROUP BY ALL
),
axis AS (
  SELECT CAST(generate_series AS DATE) AS date
  FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 DAY)
)
SELECT u.id AS user_id, axis.date, d.weight
FROM users u CROSS JOIN axis LEFT JOIN d ON d.user_id = u.id AND d.date = axis.date
