"""A test dataset small enough to verify by hand. All names and values are fictional."""

import csv
from datetime import date

from makeready.sources.layouts import ENTRY_CSV, PLAN_TSV

TIME_ENTRIES_CSV = """\
1,100001,01.201,1,11,PRESS-A,Acerto,1,Ana,"10.000,00",30/01/2024-07:00,30/01/2024-07:30,"0,50",0
2,100001,01.201,2,11,PRESS-A,Produção,1,Ana,10.000,30/01/2024-07:30,30/01/2024-09:30,"2,00",4.000
3,100001,01.201,3,11,PRESS-A,Produção,1,Ana,10.000,30/01/2024-09:30,30/01/2024-11:00,"1,50",9.000
4,100001,01.201,4,11,PRESS-A,Ocioso,1,Ana,"10.000,00",30/01/2024-14:00,30/01/2024-15:00,"1,00",0
5,100002A,01.201,1,11,PRESS-A,Acerto,2,Bruno,1.000,31/01/2024-13:00,31/01/2024-14:30,"1,50",0
6,100002A,01.201,2,12,PRESS-B,Produção,2,Bruno,1.000,31/01/2024-14:30,31/01/2024-16:30,"2,00",1.000
7,100002A,01.201,3,11,PRESS-A,Acerto,3,Carla,1.000,01/02/2024-01:00,01/02/2024-01:30,"0,50",0
8,100002A,01.201,4,11,PRESS-A,Produção,3,Carla,1.000,01/02/2024-02:34,01/02/2024-06:34,"4,00",1.500
9,100002A,01.301,5,21,CUTTER,Produção,4,Davi,2.000,01/02/2024-09:00,01/02/2024-10:00,"1,00",2.000
10,100003,201,1,11,PRESS-A,Produção,1,Ana,500,31/01/2024-06:00,31/01/2024-06:35,"0,58",400
11,100003,201,2,11,PRESS-A,,1,Ana,500,31/01/2024-05:50,31/01/2024-06:00,"0,17",500
12,100004,201,1,11,PRESS-A,Produção,1,Ana,300,01/02/2024-08:00,01/02/2024-08:30,"0,50",100
13,100004,201,2,11,PRESS-A,Produção,2,Bruno,300,01/02/2024-22:00,01/02/2024-23:00,"1,00",200
14,100005,201,1,12,PRESS-B,Acerto,4,Davi,100,01/02/2024-14:00,01/02/2024-14:15,"0,25",0
15,100005,201,2,12,PRESS-B,Produção,4,Davi,100,01/02/2024-14:15,01/02/2024-14:45,"0,50",100
16,100006,201,1,12,PRESS-B,Acerto,4,Davi,100,01/02/2024-15:00,01/02/2024-16:00,"1,00",0
17,100007,201,1,12,PRESS-B,Produção,4,Davi,100,01/02/2024-16:00,01/02/2024-17:00,"1,00",100
18,12345,201,1,12,PRESS-B,Produção,4,Davi,100,01/02/2024-17:00,01/02/2024-18:00,"1,00",100
19,100001,201,5,,PRESS-A,Produção,1,Ana,99.000,30/01/2024-11:00,30/01/2024-12:00,"1,00",100
20,100001,201,6,11,PRESS-A,Produção,2,Bruno,10.000,30/01/2024-11:00,31/02/2024-12:00,"1,00",100
21,100001,201,7,11,PRESS-A,Produção,,,10.000,30/01/2024-11:00,30/01/2024-12:00,"1,00",100
22,100001,,8,11,PRESS-A,Produção,1,Ana,10.000,30/01/2024-12:00,30/01/2024-13:00,"1,00",100
"""

_PLAN_FIELDS = ("order_id", "stage", "plan_setup_h", "plan_run_h", "status")
PLANS = [
    dict(zip(_PLAN_FIELDS, row))
    for row in [
        (
            "100001",
            "201",
            "1,00",
            "4,00",
            "Concluído",
        ),  # single slice, below planned quantity
        (
            "100002A",
            "201",
            "2,00",
            "6,00",
            "Concluído",
        ),  # capped by another stage's quantity
        ("100002A", "301", "9,00", "9,00", "Concluído"),
        (
            "100003",
            "201",
            "0,75",
            "2,00",
            "Concluído",
        ),  # single slice without setup time
        ("100004", "201", "1,00", "1,00", "Concluído"),  # two slices without setup time
        (
            "100005",
            "201",
            "0,50",
            "1,00",
            "Concluído",
        ),  # duplicate join key doubles the hours
        ("100005", "201", "0,25", "3,00", "Concluído"),
        ("100006", "201", "1,00", "1,00", "Concluído"),  # zero produced quantity
        ("100007", "201", "1,00", "1,00", "Aberto"),
        ("12345", "201", "1,00", "1,00", "Concluído"),
    ]
]
PLAN_FILE_CONTENT = "".join(
    "\t".join(row.get(field, "") for field in PLAN_TSV.fields) + "\n" for row in PLANS
)

JAN_30 = date(2024, 1, 30)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)

EXPECTED_SHIFT_REPORT = [
    (JAN_30, "PRESS-A", "1 Turno", 4.6, 4.6, 5.0, 5.0),
    (JAN_31, "PRESS-A", "1 Turno", 2.75, 7.35, 0.0, 5.0),
    (JAN_31, "PRESS-A", "2 Turno", 3.7, 3.7, 3.5, 3.5),
    (JAN_31, "PRESS-A", "3 Turno", 4.9, 4.9, 4.5, 4.5),
    (FEB_1, "PRESS-A", "1 Turno", 0.333, 0.333, 0.0, 0.0),
    (FEB_1, "PRESS-A", "3 Turno", 0.667, 0.667, 0.0, 0.0),
    (FEB_1, "PRESS-B", "2 Turno", 3.5, 3.5, 3.5, 3.5),
]


def build_source_tables():
    entries = list(csv.DictReader(TIME_ENTRIES_CSV.splitlines(), ENTRY_CSV.fields))
    return {"time_entries": entries, "production_plans": PLANS}
