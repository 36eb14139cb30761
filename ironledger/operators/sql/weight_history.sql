SELECT user_id, list(date ORDER BY date DESC, id DESC) AS dates, list(weight ORDER BY date DESC, id DESC) AS weights
FROM user_weight GROUP BY user_id
