WITH involved AS (
    SELECT ma_bn, so_bien_lai, date_trunc('month', ngay_thu)::DATE AS paid_month,
        unnest(['nguoi_thu', 'bac_si_chi_dinh', 'bac_si_thuc_hien', 'nguoi_tiep_nhan']) AS role,
        unnest([nguoi_thu_id, bac_si_chi_dinh_id, bac_si_thuc_hien_id, nguoi_tiep_nhan_id])
            AS staff_id
    FROM stored_visits JOIN stored_receipts USING (so_bien_lai)
)
SELECT staff_id, role, paid_month, staff_name,
    count(*) AS visits, count(DISTINCT so_bien_lai) AS receipts, count(DISTINCT ma_bn) AS patients
FROM involved LEFT JOIN stored_staffs USING (staff_id)
WHERE staff_id IS NOT NULL
GROUP BY ALL
