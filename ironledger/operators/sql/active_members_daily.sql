WITH axis AS (
  SELECT CAST(generate_series AS DATE) AS date
  FROM generate_series(DATE '$month30_first', DATE '$as_of', INTERVAL 1 DAY)
)
SELECT axis.date, CAST(COUNT(DISTINCT pm.user_id) AS BIGINT) AS active_members
FROM axis LEFT JOIN paid_memberships pm ON pm.date <= axis.date AND pm.expiry_date >= axis.date
GROUP BY axis.date
