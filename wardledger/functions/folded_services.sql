-- The stored services with all text folded.
SELECT lower(rtrim(COLUMNS(* EXCLUDE (gia_goc, gia_mua, gia_ban)), ' ')), gia_goc, gia_mua, gia_ban
FROM stored_services
