WITH m AS (
  SELECT user_id, strftime(date, '%Y-%m') AS month,
         CAST(SUM(weight) AS DOUBLE) / COUNT(weight) AS average_weight
  FROM user_weight WHERE date BETWEEN DATE '$partial_first' AND DATE '$month_last' GROUP BY ALL
),
axis AS (
  SELECT strftime(CAST(generate_series AS DATE), '%Y-%m') AS month
  FROM generate_series(date_trunc('month', DATE '$partial_first'), DATE '$month_last', INTERVAL 1 MONTH)
)
SELECT u.id AS user_id, axis.month, m.average_weight
FROM users u CROSS JOIN axis LEFT JOIN m ON m.user_id = u.id AND m.month = axis.month
