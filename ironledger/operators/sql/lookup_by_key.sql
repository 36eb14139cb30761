SELECT 'plan' AS kind, k.id, m.id IS NOT NULL AS found, m.membership_name AS name
FROM (SELECT DISTINCT membership_id AS id FROM paid_memberships WHERE membership_id IS NOT NULL) k
LEFT JOIN memberships m ON m.id = k.id
UNION ALL
SELECT 'exercise', k.id, e.id IS NOT NULL, e.name
FROM (SELECT DISTINCT exercise_id AS id FROM workout_exercises WHERE exercise_id IS NOT NULL) k
LEFT JOIN exercises e ON e.id = k.id
UNION ALL
SELECT 'user', k.id, u.id IS NOT NULL, u.name
FROM (SELECT DISTINCT user_id AS id FROM workouts WHERE user_id IS NOT NULL) k
LEFT JOIN users u ON u.id = k.id
