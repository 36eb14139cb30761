WITH links AS (
  SELECT r.coach_id, l.user_id AS client_id
  FROM (SELECT user_id, arg_max(routine_id, (date, id)) AS routine_id FROM workouts GROUP BY user_id) l
  JOIN routines r ON r.id = l.routine_id
  WHERE r.coach_id <> l.user_id
),
q AS (
  SELECT user_id, max(expiry_date) AS expiry_date FROM paid_memberships
  WHERE date <= DATE '$as_of' AND expiry_date >= DATE '$as_of' GROUP BY user_id
),
c AS (SELECT coach_id, COUNT(DISTINCT client_id) AS n FROM links GROUP BY coach_id),
t AS (SELECT user_id, COUNT(*) AS n FROM workouts GROUP BY user_id)
SELECT u.id, u.name, u.bio, u.image_url,
       CASE u.role WHEN 1 THEN 'client' WHEN 2 THEN 'coach' WHEN 3 THEN 'admin' END AS role,
       CAST(greatest(COALESCE(q.expiry_date - DATE '$as_of', 0), 0) AS INTEGER) AS membership_days_remaining,
       CASE WHEN q.expiry_date - DATE '$as_of' > 0 THEN q.expiry_date END AS membership_expiry_date,
       CASE WHEN u.role = 2 THEN CAST(COALESCE(c.n, 0) AS BIGINT) END AS client_count,
       CASE WHEN u.role = 1 THEN CAST(COALESCE(t.n, 0) AS BIGINT) END AS workout_count
FROM users u LEFT JOIN q ON q.user_id = u.id LEFT JOIN c ON c.coach_id = u.id LEFT JOIN t ON t.user_id = u.id
