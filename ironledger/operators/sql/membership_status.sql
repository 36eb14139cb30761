WITH q AS (
  SELECT user_id, arg_max(membership_id, (expiry_date, id)) AS membership_id, max(expiry_date) AS expiry_date
  FROM paid_memberships
  WHERE date <= DATE '$as_of' AND expiry_date >= DATE '$as_of'
  GROUP BY user_id
)
SELECT u.id AS user_id, q.user_id IS NOT NULL AS has_active_membership, m.membership_name, q.expiry_date,
       CAST(COALESCE(q.expiry_date - DATE '$as_of', 0) AS INTEGER) AS days_remaining
FROM users u LEFT JOIN q ON q.user_id = u.id LEFT JOIN memberships m ON m.id = q.membership_id
