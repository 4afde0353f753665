WITH {scored}
SELECT secondary_id, name, player_id, matched FROM crosswalk
