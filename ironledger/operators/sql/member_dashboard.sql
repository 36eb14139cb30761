WITH axis AS (
  SELECT CAST(generate_series AS DATE) AS day
  FROM generate_series(DATE '$week_first', DATE '$as_of', INTERVAL 1 DAY)
),
v AS (
  SELECT w.user_id, CAST(w.date AS DATE) AS day, SUM(s.weight * s.reps) AS vol
  FROM workout_exercise_sets s JOIN workout_exercises we ON we.id = s.workout_exercise_id
  JOIN workouts w ON w.id = we.workout_id
  WHERE CAST(w.date AS DATE) BETWEEN DATE '$week_first' AND DATE '$as_of'
  GROUP BY ALL
),
wt AS (
  SELECT user_id, date AS day, arg_max(weight, id) AS weight FROM user_weight
  WHERE date BETWEEN DATE '$week_first' AND DATE '$as_of' GROUP BY ALL
),
grid AS (
  SELECT u.id AS user_id,
         list(CAST(COALESCE(v.vol, 0) AS DECIMAL(38,2)) ORDER BY axis.day) AS volumes,
         list(wt.weight ORDER BY axis.day) AS weights
  FROM users u CROSS JOIN axis
  LEFT JOIN v ON v.user_id = u.id AND v.day = axis.day
  LEFT JOIN wt ON wt.user_id = u.id AND wt.day = axis.day
  GROUP BY u.id
),
q AS (
  SELECT user_id, max(expiry_date) AS expiry_date FROM paid_memberships
  WHERE date <= DATE '$as_of' AND expiry_date >= DATE '$as_of' GROUP BY user_id
),
lw AS (
  SELECT user_id, CAST(max(date) AS DATE) AS d FROM workouts WHERE CAST(date AS DATE) <= DATE '$as_of' GROUP BY user_id
)
SELECT g.user_id, g.volumes, g.weights, q.user_id IS NOT NULL AS has_active_membership,
       CAST(COALESCE(q.expiry_date - DATE '$as_of', 0) AS INTEGER) AS days_remaining, lw.d AS last_workout_date
FROM grid g LEFT JOIN q ON q.user_id = g.user_id LEFT JOIN lw ON lw.user_id = g.user_id
