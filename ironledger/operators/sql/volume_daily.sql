WITH w AS (
  SELECT id AS workout_id, user_id, CAST(date AS DATE) AS day FROM workouts
  WHERE CAST(date AS DATE) BETWEEN DATE '$first' AND DATE '$last'
),
v AS (
  SELECT w.user_id, w.day, SUM(s.weight * s.reps) AS vol
  FROM workout_exercise_sets s
  JOIN workout_exercises we ON we.id = s.workout_exercise_id
  JOIN w ON w.workout_id = we.workout_id
  GROUP BY w.user_id, w.day
),
axis AS (
  SELECT CAST(generate_series AS DATE) AS day
  FROM generate_series(DATE '$first', DATE '$last', INTERVAL 1 DAY)
)
SELECT u.id AS user_id, axis.day AS date, CAST(COALESCE(v.vol, 0) AS DECIMAL(38,2)) AS total_volume
FROM users u CROSS JOIN axis
LEFT JOIN v ON v.user_id = u.id AND v.day = axis.day
