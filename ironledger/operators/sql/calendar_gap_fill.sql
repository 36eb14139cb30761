WITH c AS (
  SELECT user_id, CAST(date AS DATE) AS bucket, COUNT(*) AS n FROM workouts
  WHERE CAST(date AS DATE) BETWEEN DATE '$first' AND DATE '$last'
  GROUP BY ALL
),
axis AS (
  SELECT CAST(generate_series AS DATE) AS bucket
  FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 DAY)
)
SELECT u.id AS user_id, axis.bucket, CAST(COALESCE(c.n, 0) AS BIGINT) AS workouts
FROM users u CROSS JOIN axis LEFT JOIN c ON c.user_id = u.id AND c.bucket = axis.bucket
