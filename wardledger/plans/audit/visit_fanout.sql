WITH bills AS (
    SELECT ma_bn, so_bien_lai, count(*) AS visits FROM stored_visits GROUP BY ALL HAVING visits > 1
), charged AS (
    SELECT v.ma_bn, v.so_bien_lai, lower(rtrim(ma_dv, ' ')), so_luong, so_tien, thuc_thu, mien_giam,
        count(*) AS copies, sum(thuc_thu) AS all_copies
    FROM stored_service_details JOIN stored_visits v USING (visit_id)
    GROUP BY ALL
)
SELECT ma_bn, so_bien_lai, visits,
    coalesce(sum(copies), 0)::BIGINT AS detail_rows,
    count(copies) AS charges,
    coalesce(sum(all_copies), 0) AS stored_total,
    coalesce(sum(thuc_thu), 0) AS charge_total,
    stored_total - charge_total AS overstated
FROM bills LEFT JOIN charged USING (ma_bn, so_bien_lai)
GROUP BY ma_bn, so_bien_lai, visits
