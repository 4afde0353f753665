WITH {scored}
SELECT id, name FROM secondary_names
