WITH RECURSIVE mentions AS (
    SELECT nguoi_thu_id AS staff_id FROM stored_receipts
    UNION ALL
    SELECT unnest([bac_si_chi_dinh_id, bac_si_thuc_hien_id, nguoi_tiep_nhan_id]) FROM stored_visits
), staff AS (
    SELECT staff_id, staff_name,
        trim(regexp_replace(
            replace(strip_accents(lower(staff_name)), 'đ', 'd'), '[\s\pZ]+', ' ', 'g')) AS plain,
        (SELECT count(*) FROM mentions WHERE mentions.staff_id = s.staff_id) AS uses
    FROM stored_staffs s
), links AS (
    SELECT a.staff_id, b.staff_id AS other
    FROM staff a JOIN staff b ON levenshtein(a.plain, b.plain) <= 1
), reached AS (
    FROM links
    UNION
    SELECT reached.staff_id, links.other FROM reached JOIN links ON links.staff_id = reached.other
)
SELECT staff.staff_id, staff.uses,
    first(peer.staff_id ORDER BY peer.uses DESC, peer.staff_id) AS survivor_id,
    first(peer.staff_name ORDER BY peer.uses DESC, peer.staff_id) AS survivor_name,
    count(*) AS group_size
FROM staff
JOIN reached ON reached.staff_id = staff.staff_id
JOIN staff peer ON peer.staff_id = reached.other
GROUP BY staff.staff_id, staff.uses
