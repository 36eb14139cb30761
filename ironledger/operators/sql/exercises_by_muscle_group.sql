SELECT id, name, description, muscle_group_id, image_url FROM exercises
WHERE muscle_group_id IN (SELECT id FROM muscle_groups)
