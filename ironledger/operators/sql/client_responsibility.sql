WITH links AS (
  SELECT r.coach_id, l.user_id AS client_id
  FROM (SELECT user_id, arg_max(routine_id, (date, id)) AS routine_id FROM workouts GROUP BY user_id) l
  JOIN routines r ON r.id = l.routine_id
  WHERE r.coach_id <> l.user_id
),
pairs AS (
  SELECT DISTINCT r.coach_id, w.user_id AS client_id
  FROM workouts w JOIN routines r ON r.id = w.routine_id
  WHERE r.coach_id <> w.user_id
)
SELECT p.coach_id, p.client_id, u.name, u.bio, u.workouts, u.image_url,
       EXISTS (SELECT 1 FROM links l WHERE l.coach_id = p.coach_id AND l.client_id = p.client_id) AS is_responsible
FROM pairs p JOIN users u ON u.id = p.client_id AND u.role = 1
