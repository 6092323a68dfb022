"""Hospital billing data model: the flat export schema and its seven normalized tables."""

from dataclasses import replace

from wardledger.model import Field, Table

MAX_TEXT_LENGTH = 255
MAX_CODE_LENGTH = 50

# Schema of a billed service line: column name, type, JSON key in the export, and maximum length.
EXPORT_FIELDS = (
    Field("ma_bn", "bigint", "Mã BN"),  # patient id
    Field("ho_va_ten", "string", "Họ và tên", MAX_TEXT_LENGTH),  # patient name
    Field("nam_sinh", "int", "Năm sinh"),  # birth year
    Field("phai", "string", "Phái", MAX_TEXT_LENGTH),  # sex
    Field("dia_chi", "string", "Địa chỉ", MAX_TEXT_LENGTH),  # address
    Field("dien_thoai", "string", "Điện thoại", MAX_TEXT_LENGTH),  # phone
    Field("so_the", "string", "Số thẻ", MAX_TEXT_LENGTH),  # insurance card
    Field("ma_kcb", "bigint", "Mã KCB"),  # registered care facility
    Field("so_bien_lai", "bigint", "Số biên lai"),  # receipt number
    Field("ngay_thu", "string", "Ngày thu", MAX_TEXT_LENGTH),  # payment time, as text
    Field("ngay_vao", "double", "Ngày vào"),  # admission, as a serial date
    Field("ngay_ra", "double", "Ngày ra"),  # discharge, as a serial date
    Field("nguoi_thu", "string", "Người thu", MAX_TEXT_LENGTH),  # cashier
    Field(
        "bac_si_chi_dinh", "string", "Bác sĩ chỉ định", MAX_TEXT_LENGTH
    ),  # ordering doctor
    Field(
        "bac_si_thuc_hien", "string", "Bác sĩ thực hiện", MAX_TEXT_LENGTH
    ),  # performing doctor
    Field(
        "nguoi_tiep_nhan", "string", "Người tiếp nhận", MAX_TEXT_LENGTH
    ),  # receptionist
    Field("ma_dv", "string", "Mã DV", MAX_CODE_LENGTH),  # service code
    Field("ten_dich_vu", "string", "Tên dịch vụ", MAX_TEXT_LENGTH),  # service name
    Field("dvt", "string", "ĐVT", MAX_TEXT_LENGTH),  # unit
    Field("loai_vien_phi", "string", "Loại viện phí", MAX_TEXT_LENGTH),  # fee type
    Field("nhom_vien_phi", "string", "Nhóm viện phí", MAX_TEXT_LENGTH),  # fee group
    Field("gia_goc", "int", "Giá gốc"),  # base price
    Field("gia_mua", "int", "Giá mua"),  # purchase price
    Field("gia_ban", "int", "Giá bán"),  # sale price
    Field("so_luong", "double", "Số lượng"),  # quantity
    Field("so_tien", "double", "Số tiền"),  # amount billed
    Field("thuc_thu", "double", "Thực thu"),  # amount collected
    Field("mien_giam", "double", "Miễn/giảm"),  # amount waived
    Field(
        "khoa_phong_chi_dinh", "string", "Khoa phòng chỉ định", MAX_TEXT_LENGTH
    ),  # department
    Field("doi_tuong", "string", "Đối tượng", MAX_TEXT_LENGTH),  # payer category
    Field("chuan_doan", "string", "Chẩn đoán", MAX_TEXT_LENGTH),  # primary diagnosis
    Field("ma_icd", "string", "Mã ICD", MAX_TEXT_LENGTH),  # primary ICD code
    Field(
        "chuan_doan_kem_theo", "string", "Chẩn đoán kèm theo", MAX_TEXT_LENGTH
    ),  # secondary diagnoses
    Field(
        "ma_icd_kem_theo", "string", "Mã ICD kèm theo", MAX_TEXT_LENGTH
    ),  # secondary ICD codes
    Field("xu_tri", "string", "Xử trí", MAX_TEXT_LENGTH),  # treatment
)
EXPORT_COLUMNS = [field.name for field in EXPORT_FIELDS]

SERIAL_DATE_COLUMNS = ["ngay_vao", "ngay_ra"]
VISIT_ROLES = ["bac_si_chi_dinh", "bac_si_thuc_hien", "nguoi_tiep_nhan"]
STAFF_ROLES = ["nguoi_thu", *VISIT_ROLES]
MEASURES = ["so_luong", "so_tien", "thuc_thu", "mien_giam"]
# Natural keys that the loads use to identify and join rows.
LOAD_KEYS = ["ma_bn", "ma_dv", "so_bien_lai", *STAFF_ROLES]

# Join key from lines to visits: a line matches every visit with the same receipt and patient.
BILL_KEY = ["so_bien_lai", "ma_bn"]
# Columns that identify a visit, and the subset required for a line to produce one.
VISIT_KEY = [*BILL_KEY, *VISIT_ROLES, "khoa_phong_chi_dinh", "doi_tuong"]
VISIT_REQUIRED_COLUMNS = [*BILL_KEY, "bac_si_chi_dinh", "nguoi_tiep_nhan"]
# Deduplication key for charges. A null waived amount is treated as zero.
CHARGE_KEY = [*BILL_KEY, "ma_dv", *MEASURES]
CHARGE_REQUIRED_COLUMNS = [*BILL_KEY, "ma_dv"]
CHARGE_DEFAULTS = {"mien_giam": 0.0}
# A receipt is an inpatient stay if the time from admission to discharge is within this range.
MIN_STAY_DAYS = 1
MAX_STAY_DAYS = 365


def _get_export_fields(*names: str, **overrides: object) -> list[Field]:
    """Return the named export fields with `overrides` applied, for use in a table definition."""
    return [
        replace(EXPORT_FIELDS[EXPORT_COLUMNS.index(name)], **overrides)
        for name in names
    ]


STAFFS = Table(
    "Staffs",
    "stored_staffs",
    (
        Field("staff_id", "bigint", required=True),
        Field(
            "staff_name",
            "string",
            max_length=MAX_TEXT_LENGTH,
            required=True,
            unique=True,
        ),
    ),
    assigned_key=True,
)

SERVICES = Table(
    "Services",
    "stored_services",
    (
        *_get_export_fields("ma_dv", "ten_dich_vu", required=True),
        *_get_export_fields(
            "dvt", "loai_vien_phi", "nhom_vien_phi", "gia_goc", "gia_mua", "gia_ban"
        ),
    ),
)

PATIENTS = Table(
    "Patients",
    "stored_patients",
    (
        *_get_export_fields("ma_bn", "ho_va_ten", required=True),
        *_get_export_fields(
            "nam_sinh", "phai", "dia_chi", "dien_thoai", "so_the", "ma_kcb"
        ),
    ),
    stored_key_wins=True,
)

RECEIPTS = Table(
    "Receipts",
    "stored_receipts",
    (
        *_get_export_fields("so_bien_lai", required=True),
        Field("ngay_thu", "timestamp_ntz", required=True),
        Field("nguoi_thu_id", "bigint", required=True, refers_to="Staffs"),
        Field("ngay_vao", "timestamp_ntz"),
        Field("ngay_ra", "timestamp_ntz"),
    ),
    stored_key_wins=True,
)

VISITS = Table(
    "Visits",
    "stored_visits",
    (
        Field("visit_id", "bigint", required=True),
        *_get_export_fields("ma_bn", required=True, refers_to="Patients"),
        *_get_export_fields("so_bien_lai", required=True, refers_to="Receipts"),
        *[Field(f"{role}_id", "bigint", refers_to="Staffs") for role in VISIT_ROLES],
        *_get_export_fields("khoa_phong_chi_dinh", "doi_tuong"),
    ),
    assigned_key=True,
    sorted_by="so_bien_lai",
)

DIAGNOSIS = Table(
    "Diagnosis",
    "stored_diagnosis",
    (
        Field("diagnosis_id", "bigint", required=True),
        Field("visit_id", "bigint", required=True, refers_to="Visits"),
        *_get_export_fields(
            "chuan_doan", "ma_icd", "chuan_doan_kem_theo", "ma_icd_kem_theo", "xu_tri"
        ),
    ),
    assigned_key=True,
    sorted_by="visit_id",
)

SERVICE_DETAILS = Table(
    "ServiceDetails",
    "stored_service_details",
    (
        Field("detail_id", "bigint", required=True),
        Field("visit_id", "bigint", required=True, refers_to="Visits"),
        *_get_export_fields("ma_dv", required=True, refers_to="Services"),
        *_get_export_fields("so_bien_lai", required=True),
        *_get_export_fields(*MEASURES),
    ),
    assigned_key=True,
    sorted_by="so_bien_lai",
)

# Dependency order: parent tables come before the tables that reference them.
TABLES = (STAFFS, SERVICES, PATIENTS, RECEIPTS, VISITS, DIAGNOSIS, SERVICE_DETAILS)
TABLE_BY_LABEL = {table.label: table for table in TABLES}
