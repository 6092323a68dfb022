-- uses: folded_lines, folded_staffs
WITH versions AS (
    SELECT DISTINCT so_bien_lai, paid_at AS ngay_thu, staff_id AS nguoi_thu_id,
        admitted_at AS ngay_vao, discharged_at AS ngay_ra
    FROM folded_lines
    JOIN folded_staffs ON nguoi_thu = name
    ANTI JOIN stored_receipts USING (so_bien_lai)
    WHERE so_bien_lai IS NOT NULL
)
SELECT * FROM versions
QUALIFY count(*) OVER (PARTITION BY so_bien_lai) = 1 AND ngay_thu IS NOT NULL
