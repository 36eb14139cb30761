WITH a AS (
  SELECT w.routine_id, COUNT(DISTINCT w.user_id) AS n
  FROM workouts w JOIN routines r ON r.id = w.routine_id GROUP BY w.routine_id
)
SELECT r.id, r.name, r.description, r.created_at, r.coach_id, CAST(COALESCE(a.n, 0) AS BIGINT) AS assigned_clients_count
FROM routines r JOIN users u ON u.id = r.coach_id AND u.role = 2
LEFT JOIN a ON a.routine_id = r.id
