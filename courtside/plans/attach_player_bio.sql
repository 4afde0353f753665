WITH {scored}
SELECT tourney_id, match_num, result, player_id, name, dob, hand, height, ioc, country
FROM scored
