WITH coded AS (
    SELECT visit_id, list_sort(list(DISTINCT lower(rtrim(ma_icd, ' ')))) AS codes
    FROM stored_diagnosis
    WHERE ma_icd IS NOT NULL
    GROUP BY visit_id
)
SELECT d.*, v.ma_bn, ho_va_ten, nam_sinh, khoa_phong_chi_dinh, doi_tuong,
    (SELECT staff_name FROM stored_staffs WHERE staff_id = bac_si_chi_dinh_id) AS bac_si_chi_dinh,
    (SELECT staff_name FROM stored_staffs WHERE staff_id = bac_si_thuc_hien_id) AS bac_si_thuc_hien,
    (SELECT staff_name FROM stored_staffs WHERE staff_id = nguoi_tiep_nhan_id) AS nguoi_tiep_nhan,
    ngay_thu, ngay_vao, ngay_ra,
    (SELECT staff_name FROM stored_staffs WHERE staff_id = nguoi_thu_id) AS nguoi_thu,
    ten_dich_vu, nhom_vien_phi, gia_ban, coalesce(codes, []) AS icd_codes
FROM stored_service_details d
LEFT JOIN stored_visits v ON v.visit_id = d.visit_id
LEFT JOIN stored_patients p ON p.ma_bn = v.ma_bn
LEFT JOIN stored_receipts r ON r.so_bien_lai = d.so_bien_lai
LEFT JOIN stored_services s ON lower(rtrim(s.ma_dv, ' ')) = lower(rtrim(d.ma_dv, ' '))
LEFT JOIN coded ON coded.visit_id = d.visit_id
