SELECT role, id, name, image_url FROM users WHERE role IN (1, 2)
