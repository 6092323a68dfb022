-- uses: timed_lines
-- The timed lines with all text folded, and with `waived` for a waiver that is never null.
-- Adding zero turns -0.0 into 0.0.
SELECT ma_bn, nam_sinh, ma_kcb, so_bien_lai, gia_goc, gia_mua, gia_ban,
    COLUMNS(['ngay_vao', 'ngay_ra', 'so_luong', 'so_tien', 'thuc_thu', 'mien_giam']) + 0,
    lower(rtrim(COLUMNS([
        'ho_va_ten', 'phai', 'dia_chi', 'dien_thoai', 'so_the', 'ngay_thu', 'nguoi_thu',
        'bac_si_chi_dinh', 'bac_si_thuc_hien', 'nguoi_tiep_nhan', 'ma_dv', 'ten_dich_vu', 'dvt',
        'loai_vien_phi', 'nhom_vien_phi', 'khoa_phong_chi_dinh', 'doi_tuong', 'chuan_doan',
        'ma_icd', 'chuan_doan_kem_theo', 'ma_icd_kem_theo', 'xu_tri']), ' ')),
    batch_date, paid_at, admitted_at, discharged_at, coalesce(mien_giam, 0) AS waived
FROM timed_lines
