-- uses: timed_lines
SELECT so_bien_lai, ngay_vao, ngay_ra, admitted_at, discharged_at FROM timed_lines
