WITH {scored}
SELECT * FROM merged_registry
