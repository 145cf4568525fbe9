SELECT DISTINCT coalesce(COLUMNS(* EXCLUDE (row_id, landed_at)), '') FROM card_feed
