WITH win AS (
  SELECT w.id, w.user_id, r.coach_id FROM workouts w JOIN routines r ON r.id = w.routine_id
  WHERE CAST(w.date AS DATE) BETWEEN DATE '$month30_first' AND DATE '$as_of'
),
vol AS (
  SELECT win.coach_id, SUM(s.weight * s.reps) AS v
  FROM workout_exercise_sets s JOIN workout_exercises we ON we.id = s.workout_exercise_id
  JOIN win ON win.id = we.workout_id GROUP BY win.coach_id
)
SELECT u.id AS coach_id,
       CAST((SELECT COUNT(*) FROM routines r WHERE r.coach_id = u.id) AS BIGINT) AS routines,
       CAST((SELECT COUNT(*) FROM win WHERE win.coach_id = u.id) AS BIGINT) AS workouts,
       CAST((SELECT COUNT(DISTINCT user_id) FROM win WHERE win.coach_id = u.id) AS BIGINT) AS trainees,
       CAST(COALESCE(vol.v, 0) AS DECIMAL(38,2)) AS volume
FROM users u LEFT JOIN vol ON vol.coach_id = u.id
WHERE u.role = 2
