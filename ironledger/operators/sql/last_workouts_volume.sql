WITH r AS (
  SELECT id, user_id, date, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rank
  FROM workouts
),
v AS (
  SELECT we.workout_id, SUM(s.weight * s.reps) AS vol
  FROM workout_exercise_sets s JOIN workout_exercises we ON we.id = s.workout_exercise_id
  GROUP BY we.workout_id
)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.id AS workout_id, r.date,
       CAST(trunc(COALESCE(v.vol, 0)) AS BIGINT) AS total_volume
FROM r LEFT JOIN v ON v.workout_id = r.id
WHERE r.rank <= 7
