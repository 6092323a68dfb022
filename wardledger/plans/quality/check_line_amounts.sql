SELECT batch_date, so_bien_lai, ma_bn, ma_dv, gia_ban, so_luong, so_tien, thuc_thu, mien_giam,
    so_tien - so_luong * gia_ban AS billed_gap,
    thuc_thu - (so_tien - coalesce(mien_giam, 0)) AS collected_gap
FROM billing_lines
WHERE abs(billed_gap) >= 1 OR abs(collected_gap) >= 1
