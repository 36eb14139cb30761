WITH pairs AS (
  SELECT user_id AS viewer_id, id AS workout_id, user_id AS owner FROM workouts
  UNION
  SELECT r.coach_id, w.id, w.user_id FROM workouts w JOIN routines r ON r.id = w.routine_id
)
SELECT p.viewer_id, p.workout_id,
       p.viewer_id = p.owner OR EXISTS (SELECT 1 FROM users u WHERE u.id = p.viewer_id AND u.role <> 1) AS visible
FROM pairs p
