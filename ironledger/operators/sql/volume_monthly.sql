WITH w AS (
  SELECT id AS workout_id, user_id, strftime(CAST(date AS DATE), '%Y-%m') AS month FROM workouts
  WHERE CAST(date AS DATE) BETWEEN DATE '$month_first' AND DATE '$month_last'
),
v AS (
  SELECT w.user_id, w.month, SUM(s.weight * s.reps) AS vol
  FROM workout_exercise_sets s
  JOIN workout_exercises we ON we.id = s.workout_exercise_id
  JOIN w ON w.workout_id = we.workout_id
  GROUP BY w.user_id, w.month
),
axis AS (
  SELECT strftime(CAST(generate_series AS DATE), '%Y-%m') AS month
  FROM generate_series(DATE '$month_first', DATE '$month_last', INTERVAL 1 MONTH)
)
SELECT u.id AS user_id, axis.month, CAST(COALESCE(v.vol, 0) AS DECIMAL(38,2)) AS total_volume
FROM users u CROSS JOIN axis
LEFT JOIN v ON v.user_id = u.id AND v.month = axis.month
