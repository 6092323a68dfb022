-- uses: charge_holders
WITH shares AS (
    SELECT *, count(*) OVER (
        PARTITION BY so_bien_lai, ma_bn, ma_dv, so_luong, so_tien, thuc_thu, mien_giam) AS holders
    FROM charge_holders
)
SELECT lower(rtrim(khoa_phong_chi_dinh, ' ')) AS khoa_phong_chi_dinh,
    lower(rtrim(doi_tuong, ' ')) AS doi_tuong,
    count(DISTINCT visit_id) AS visits,
    coalesce(sum(so_tien / holders), 0) AS billed,
    coalesce(sum(mien_giam / holders), 0) AS waived,
    coalesce(sum(thuc_thu / holders), 0) AS collected
FROM shares JOIN stored_visits USING (visit_id)
GROUP BY 1, 2
