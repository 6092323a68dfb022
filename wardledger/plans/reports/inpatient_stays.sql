-- The receipts that cover from one full day to a year.
SELECT so_bien_lai, ngay_vao, ngay_ra,
    date_diff('millisecond', ngay_vao, ngay_ra) / 86400000 AS length_days
FROM stored_receipts
WHERE length_days BETWEEN 1 AND 365
