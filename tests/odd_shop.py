"""Generate a small random shop dataset with nulls, ties, duplicates, malformed text, hot keys and late rows.

All names and corrupted values are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from makeready.rules import COMPLETED, IDLE, OPEN, RUN, RUNNING, SETUP
from makeready.sources.layouts import ENTRY_CSV, ENTRY_TSV, PLAN_TSV
from tests.support import at, entry, update

_ORDER_IDS = [
    f"{number:06d}{letter}" for number in range(1, 11) for letter in ("", "A", "a")
]
_EMPLOYEE_NAMES = ["Ana", "Ana ", "ANA", "José", "José", "Zoé", "7"]
_PRODUCT_FAMILIES = ["Bula", "Rótulo", 'Caixa 9"', '"Livro", capa']
_DIRTY_VALUES = [
    None,
    None,
    "",
    "NA",
    "null",
    "***",
    "1,2,3",
    "1e3",
    " 7 ",
    "-2",
    "31/02/2024",
    "0",
]
# Covers month ends, a leap day, the same month a year later, and both DST transitions of the session time zone.
_START_DATES = [
    "2023-12-29",
    "2024-01-29",
    "2024-02-27",
    "2024-04-05",
    "2024-09-06",
    "2025-01-29",
]


def generate_tables(seed):
    generator = _ShopDataGenerator(random.Random(seed))
    daily_runs = [generator.daily_run(day) for day in range(45)]
    mistyped_year = entry(
        order_id="000900", start_ts="4/3/0224-08:00", end_ts="4/3/0224-09:00"
    )
    entries = generator.with_copies(
        [*(generator.entry() for _ in range(700)), *daily_runs, mistyped_year]
    )
    plans = generator.with_copies([generator.plan() for _ in range(110)])
    return {
        "time_entries": generator.numbered(entries),
        "production_plans": generator.numbered(plans),
        "entry_updates": generator.feed([generator.entry() for _ in range(150)]),
        "plan_updates": generator.feed([generator.plan() for _ in range(70)]),
        "entry_csv_lines": generator.lines(entries[:300], ENTRY_CSV),
        "entry_tsv_lines": generator.lines(entries[:100], ENTRY_TSV),
        "plan_tsv_lines": generator.lines(plans, PLAN_TSV),
        "dashboard_requests": [
            {"month_arg": month, "machine_arg": machine, "shift_arg": shift}
            for month in (None, "", "1", " +02 ", "13", "maio", "1.0", " ", "NA")
            for machine in (None, "", "PRESS-1", "PRESS-%")
            for shift in (None, "1 Turno", "Sem Registro")
        ],
    }


class _ShopDataGenerator:
    def __init__(self, rng):
        self.dice = rng

    def pick(self, *choices):
        return self.dice.choice(choices)

    def hot(self, hot_key, other_keys):
        return hot_key if self.dice.random() < 1 / 3 else self.dice.choice(other_keys)

    def moment(self):
        base_date = datetime.fromisoformat(self.dice.choice(_START_DATES))
        return base_date + timedelta(
            hours=self.dice.randrange(120), minutes=self.pick(0, 0, 30, 35)
        )

    def spoiled(self, row):
        return {
            k: self.pick(*_DIRTY_VALUES) if self.dice.random() < 0.04 else v
            for k, v in row.items()
        }

    def entry(self):
        start = self.moment()
        minutes = self.pick(0, 29, 30, 31, 60, 60, 120, 240, 1500, -30)
        machine = self.hot("1", ["2", "3", "10"])
        return self.spoiled(
            {
                "entry_id": str(self.dice.randrange(900) * 97),
                "order_id": self.hot("000900", _ORDER_IDS),
                "stage": self.pick("201", "01.201", "01.201", "101", "301"),
                "entry_no": str(self.dice.randrange(9)),
                "machine_id": machine,
                "machine": f"PRESS-{machine}",
                "entry_type": self.pick(
                    SETUP, SETUP, RUN, RUN, RUN, IDLE, IDLE, "Limpeza"
                ),
                "employee_id": str(self.dice.randrange(12)),
                "employee": self.hot("Bia", _EMPLOYEE_NAMES),
                "planned_qty": self.pick("1.000", "2.500,00", "5", "12,5", "0"),
                "start_ts": f"{start.day}/{start.month}/{start:%Y-%H:%M}",
                "end_ts": f"{start + timedelta(minutes=minutes):%d/%m/%Y-%H:%M}",
                "spent_h": self.pick(
                    f"{minutes / 60:.4f}".replace(".", ","), "0,0625", "1.5"
                ),
                "produced_qty": self.pick(
                    "0", "3", "250", "400", "610", "1.100", "11.000"
                ),
                "avg_output": "***",
                "stop_code": self.pick(None, "7", "10", "É", "z"),
                "hourly_cost": "100,00",
                "total_cost": self.pick("150,00", "150,01", "6,25", "1.200,50"),
            }
        )

    def daily_run(self, day):
        produced_qty = (
            self.dice.randrange(900, 1100)
            if day < 25
            else self.dice.randrange(600, 800)
        )
        timestamps = {"start_ts": at(0, day), "end_ts": at(60, day)}
        return self.spoiled(
            entry(machine_id="4", produced_qty=str(produced_qty), **timestamps)
        )

    def plan(self):
        start = self.moment()
        due = start + timedelta(days=self.pick(-1, 0, 1, 2, 40))
        hour_columns = (
            "plan_setup_h",
            "plan_run_h",
            "effective_setup_h",
            "effective_run_h",
        )
        return self.spoiled(
            {
                "order_id": self.hot("000900", _ORDER_IDS),
                "stage": self.pick("201", "201", "0201", "101", "301"),
                "order_type": self.pick(*_PRODUCT_FAMILIES),
                "machine_code": "OFF1",
                "scheduled_machine_id": self.hot("1", ["1", "2", "3"]),
                "status": self.pick(
                    COMPLETED, COMPLETED, COMPLETED, OPEN, RUNNING, "concluído"
                ),
                "scheduled_h": self.pick("0", "1,75", "10"),
                "budgeted_cost": self.pick("0", "150,00", "2.000,00"),
                "calc_start_date": f"{start:%d/%m/%Y}",
                "calc_end_date": f"{due.day}/{due.month}/{due.year}",
                "finish_date": f"{due + timedelta(days=self.pick(-2, 0, 3)):%d/%m/%Y}",
                **{
                    name: self.pick("0", "0,3335", "1,25", "4") for name in hour_columns
                },
            }
        )

    def with_copies(self, rows):
        rows = (
            rows
            + self.dice.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 10)
        )
        return self.dice.sample(rows, len(rows))

    def numbered(self, rows):
        seq_numbers = self.dice.sample(range(-50, 10 * len(rows)), len(rows))
        return [{**row, "src_seq": seq} for row, seq in zip(rows, seq_numbers)]

    def feed(self, rows):
        return self.with_copies(
            [
                update(
                    seq,
                    row,
                    self.dice.random() < 0.2,
                    minutes=self.dice.randrange(22) * 1440,
                )
                for seq, row in enumerate(rows)
            ]
        )

    def lines(self, rows, layout):
        raw_lines = ["", " \t ", "*** fim da página ***", 'x"y', "NA"]
        for row in rows:
            fields = [row.get(name) for name in layout.fields] + [None, None]
            width = self.pick(
                *[layout.width] * 12, 12, layout.width + 1, layout.width + 2
            )
            buffer = io.StringIO()
            csv.writer(buffer, delimiter=layout.separator, lineterminator="").writerow(
                fields[:width]
            )
            raw_lines.append(buffer.getvalue())
        return self.numbered(
            [
                {
                    "file_name": self.hot("b.txt", ["A+1 março.txt", "_a=%20/.txt"]),
                    "line_text": line,
                    "line_bytes": line.encode("latin-1", "replace"),
                }
                for line in raw_lines
            ]
        )
