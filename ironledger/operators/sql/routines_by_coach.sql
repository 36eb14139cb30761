SELECT coach_id, id, name, description FROM routines
