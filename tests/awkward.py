"""Small synthetic tables of edge cases: ties, nulls, blanks, duplicates and boundary times."""

from datetime import date, timedelta
from random import Random

from tests.rows import session

PLATES = ["P1", "p1 ", "P2", "P3", " P3", "SEMPLACA", "SEMPLACA", "", " ", None]
SITES = [
    "NORTE",
    "norte ",
    "PONTE D'ARVELA",
    "Ponte d'Arvela",
    "0412",
    "A/B 5%",
    "",
    " ",
    None,
]
CATEGORIES = [
    "CAMINHAO",
    "caminhao ",
    "CAMINHAO",
    "Van leve",
    "PICKUP MÉDIA",
    "TRATOR",
    "",
    None,
]
NAMES = [
    "Ana",
    "ANA ",
    " Ana",
    "Anna",
    "Zé",
    "ZÉ",
    "<Bia> & 'Cia'",
    "\t",
    "",
    " ",
    None,
    None,
]
EXTRA_DRIVER_NAMES = [f"Driver {number}" for number in range(30)]
KEYS = ["K1", "k1 ", "K2", "K3", "ANA", "", None]
DRIVER_IDS = ["01", "02", "02 ", "03", "a4", "A4", "05", "06", "", None]
ADDRESSES = [
    "BR 1, km 1",
    "br 1 , km 2",
    "BR 1",
    'Rua "A"\\,\r\n2',
    ", km 3",
    "\\N",
    "",
    None,
]
EMAIL_CELLS = [
    "a@x.test",
    "A@X.test\t",
    " b@x.test;a@x.test ,\u00a0c@x.test\n",
    "none",
    "",
    None,
    None,
]
DAYS = [
    *(date(2023, 12, day) for day in (18, 25, 31)),
    *(date(2024, 1, day) for day in (1, 2, 7, 7, 8, 8, 9, 10, 14, 14, 15, 16)),
]
# 02:30 on this day does not exist in the tests' session time zone.
DST_TRANSITION_DATE = date(2024, 3, 10)
TIMES = (
    "00:00 00:00 00:10 00:20:00.000001 01:59 02:30 03:00 03:00:00.5 03:01 03:30 06:00 12:00 "
    "12:00:00.25 12:10 12:30 18:00 23:50 23:59 23:59:59.999999"
).split()
LENGTHS_MIN = [-60, 0, 10, 10, 30, 30, 60, 150, 720, 1440]
DELAYS = [
    timedelta(days=days) for days in (-30, -1, 0, 0, 0, 0.01, 0.5, 1, 6, 7, 7.0001, 12)
]
# Deliberately malformed feed values, mixed with valid ones that only look malformed.
FEED_TEXT = {
    "event_ts": [
        "2024-01-10 10:00:00",
        "2024-03-10 02:30:00.123456",
        "",
        "2024-02-30 10:00:00",
    ],
    "duration_s": ["00:00:30", "23:59:59.9999999", "24:00:00", "0:00:30", ""],
    "speed": ["97", "-1.5", '"88"', "121.0", "", "97,5", "NaN"],
    "address": ['"a;b"', '"say ""hi""\n"', '""', " x\\", '""""', "", 'a"b', '"open'],
}
