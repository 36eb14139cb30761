WITH k AS (SELECT lower(strip_accents(email)) AS k, id, role FROM users WHERE email IS NOT NULL),
c AS (SELECT k, COUNT(*) AS matches, min(id) AS user_id, arg_min(role, id) AS role FROM k GROUP BY k)
SELECT p.email, true AS registered, CAST(c.matches AS BIGINT) AS matches, c.user_id, c.role
FROM (SELECT DISTINCT email FROM users WHERE email IS NOT NULL) p
JOIN c ON c.k = lower(strip_accents(p.email))
