SELECT id, name FROM recipes
