SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS INTEGER) AS rank,
       id, name, date
FROM workouts
