-- uses: staged_charges, stored_charges
SELECT ma_bn, so_bien_lai, ma_dv, so_luong, so_tien, thuc_thu, mien_giam FROM staged_charges
EXCEPT
SELECT ma_bn, so_bien_lai, ma_dv, so_luong, so_tien, thuc_thu, coalesce(mien_giam, 0)
FROM stored_charges
