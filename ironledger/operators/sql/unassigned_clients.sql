WITH links AS (
  SELECT r.coach_id, l.user_id AS client_id
  FROM (SELECT user_id, arg_max(routine_id, (date, id)) AS routine_id FROM workouts GROUP BY user_id) l
  JOIN routines r ON r.id = l.routine_id
  WHERE r.coach_id <> l.user_id
)
SELECT id, name, bio, workouts, image_url FROM users
WHERE role = 1 AND id NOT IN (SELECT client_id FROM links)
