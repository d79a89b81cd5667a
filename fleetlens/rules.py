"""Business rules of the fleet reports, kept as plain default values.

Every list below is a default argument of the function that uses it, so an
operator with other status notes, brand names or card kinds passes its own.
"""

from __future__ import annotations

# Status notes stripped from licence plates by the monthly intake, in priority
# order.  Only the first note found in a plate is removed (every occurrence of
# it); later notes in the list are then ignored.
PLATE_TOKENS_SHORT = (
    "(삭제)_고객사변경",
    "_고객사변경",
    "(삭제)",
    "(반납)",
    "(교체)",
    "(진행불가)",
    "(임시)",
    "(회수)",
    "(기존)",
    "(ㅅㅈ)",
    "_",
)

# Status notes stripped from licence plates by the vehicle history, in
# priority order; same one-note rule as above.
PLATE_TOKENS_FULL = (
    "(삭제)_고객사변경",
    "_고객사변경",
    "(삭제)",
    "(삭제2)",
    "(반납)",
    "(교체)",
    "(이관)",
    "(회수예정)",
    "(교)",
    "(구)",
    "(이동)",
    "(만21세)",
    "(만26세)",
    "(탈거)",
    "(진행불가)",
    "(임시)",
    "(회수)",
    "(기존)",
    "(ㅅㅈ)",
    "(테스트)",
    "(관제)",
    "출장차량",
    "출장전용",
    "_",
)

# Customer segments.  A name containing any internal keyword is internal;
# otherwise one containing a temporary keyword, or equal to a temporary name,
# is temporary; everything else is external.  Matching is case-sensitive.
INTERNAL_KEYWORDS = ("스마트케어", "다이렉트", "준장기", "제주지점", "직영")
TEMPORARY_KEYWORDS = ("PoC", "내부", "운영센터", "계원", "반납", "애플심사")
TEMPORARY_NAMES = ("-",)

SEGMENT_INTERNAL = "internal"
SEGMENT_TEMPORARY = "temporary"
SEGMENT_EXTERNAL = "external"
SEGMENT_ALL = "all"
SEGMENTS = (SEGMENT_EXTERNAL, SEGMENT_INTERNAL, SEGMENT_TEMPORARY)
LEDGER_SEGMENTS = (SEGMENT_ALL,) + SEGMENTS

# Company used by the vehicle history when the registry has none (null or "-").
PLACEHOLDER_COMPANY = "Unassigned PoC"

# Service type of vehicles connected through a maker API (no device needed).
API_SERVICE_TYPE = 8

# Card kinds that make an active vehicle without a device valid.  The fuel
# value lacks its closing bracket, as in the operator's long-standing rule, so
# the usual fuel card does not qualify; pass ("법인(주유교통)",) to count it.
VALID_FUEL_CARDS = ("법인(주유교통",)
VALID_TOLL_CARDS = ("R하이패스(일반)",)

# Card kinds that excuse an active vehicle without a device from review.
REVIEW_EXEMPT_FUEL_CARDS = ("법인(주유교통)",)
REVIEW_EXEMPT_TOLL_CARDS = ("R하이패스(일반)", "R하이패스(SIM)")

# Days after the intake start date before which a vehicle must have been
# created to be listed for review.
REVIEW_GRACE_DAYS = 15

# Vehicles created after this instant without a device or API link count as
# "not installed yet" in the history.
NOT_INSTALLED_AFTER = "2023-12-31 00:00:00"

# Install dates on or before this instant are implausible and ignored when
# choosing a vehicle's start month.
PLAUSIBLE_INSTALL_AFTER = "2016-12-31 00:00:00"

# Defaults of the weekly report when a customer has no sales channel.
DEFAULT_CHANNEL = "일반"
MISSING_TEXT = "-"

# Customer code and business number given to hand-entered unit counts.
ADJUSTMENT_RP_CODE = "RP"
ADJUSTMENT_BIZ_NO = "111-11-11111"

# The fifteen report columns of a weekly export, in file order.
WEEKLY_REPORT_COLUMNS = (
    "company",
    "rp_code",
    "biz_no",
    "units",
    "share_basic",
    "share_premium",
    "mgmt_basic",
    "mgmt_1y",
    "mgmt_3y",
    "tracking",
    "metered",
    "other",
    "scheduler",
    "fuel",
    "toll",
)
WEEKLY_SERVICE_COLUMNS = WEEKLY_REPORT_COLUMNS[4:]
# Customer name on the total line that closes a weekly export.
WEEKLY_TOTAL_LABEL = "합계"

# Header texts of the registry export and the names the library gives them.
REGISTRY_HEADERS = {
    "carId": "car_id",
    "고객사": "company",
    "사업자번호": "biz_no",
    "RP코드": "rp_code",
    "계약번호": "contract_no",
    "차량번호": "plate",
    "모델": "model",
    "유종": "fuel_type",
    "서비스구분": "service_name",
    "data_server": "data_server",
    "차량사용여부": "in_use",
    "DEV_EUI": "device_id",
    "서비스유형": "service_type",
    "차량생성일시": "created_at",
    "현재장착일": "installed_at",
    "마지막시동on": "last_ignition_at",
    "차량갱신일시": "updated_at",
    "탈거완료작업일자": "removed_at",
    "사용시작작업일자": "activated_at",
    "계약시작일자": "contract_start_raw",
    "계약종료일자": "contract_end_raw",
}

# Sheet names and header texts of the fuel and toll card lists.
FUEL_CARD_SHEET = "주유"
FUEL_CARD_HEADERS = {"차량": "plate", "주유": "fuel_card"}
TOLL_CARD_SHEET = "하이패스"
TOLL_CARD_HEADERS = {"차량": "plate", "하이패스": "toll_card"}
