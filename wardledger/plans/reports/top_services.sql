-- uses: stored_charges
WITH sales AS (
    SELECT lower(rtrim(nhom_vien_phi, ' ')) AS fee_group, c.ma_dv, ten_dich_vu, gia_mua,
        coalesce(sum(so_luong), 0) AS quantity, coalesce(sum(thuc_thu), 0) AS collected
    FROM stored_charges c JOIN stored_services s ON c.ma_dv = lower(rtrim(s.ma_dv, ' '))
    GROUP BY ALL
)
SELECT fee_group AS nhom_vien_phi,
    (row_number() OVER (PARTITION BY fee_group ORDER BY collected DESC, ma_dv))::INT AS place,
    ma_dv, ten_dich_vu, quantity, collected, collected - quantity * gia_mua AS margin
FROM sales
QUALIFY place <= 10
