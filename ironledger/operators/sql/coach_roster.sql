WITH links AS (
  SELECT r.coach_id, l.user_id AS client_id
  FROM (SELECT user_id, arg_max(routine_id, (date, id)) AS routine_id FROM workouts GROUP BY user_id) l
  JOIN routines r ON r.id = l.routine_id
  WHERE r.coach_id <> l.user_id
)
SELECT links.coach_id, links.client_id, u.name, u.image_url
FROM links JOIN users u ON u.id = links.client_id
