SELECT u.id AS user_id, u.workouts AS stored, CAST(COALESCE(t.n, 0) AS BIGINT) AS actual
FROM users u LEFT JOIN (SELECT user_id, COUNT(*) AS n FROM workouts GROUP BY user_id) t ON t.user_id = u.id
WHERE u.workouts IS DISTINCT FROM COALESCE(t.n, 0)
