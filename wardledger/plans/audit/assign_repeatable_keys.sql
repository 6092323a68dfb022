-- uses: staged_charges
SELECT (SELECT coalesce(max(detail_id), 0) FROM stored_service_details) + row_number() OVER (
        ORDER BY so_bien_lai, ma_bn, ma_dv,
            so_luong NULLS FIRST, so_tien NULLS FIRST, thuc_thu NULLS FIRST, mien_giam) AS new_id,
    *
FROM staged_charges
