"""Layouts of the time entry and plan exports: their fields in file order, each with its parser."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from makeready.functions import parsing

FieldParser = Callable[[Column], Column]

ENTRY_FIELDS: Mapping[str, FieldParser] = {
    "entry_id": parsing.text,
    "order_id": parsing.text,
    "stage": parsing.stage_suffix,
    "entry_no": parsing.text,
    "machine_id": parsing.text,
    "machine": parsing.text,
    "entry_type": parsing.text,
    "employee_id": parsing.text,
    "employee": parsing.text,
    "planned_qty": parsing.whole_quantity,
    "start_ts": parsing.wall_clock_time,
    "end_ts": parsing.wall_clock_time,
    "spent_h": parsing.plain_decimal,
    "produced_qty": parsing.grouped_integer,
    "avg_output": parsing.grouped_integer,
    "stop_code": parsing.text,
    "hourly_cost": parsing.plain_decimal,
    "total_cost": parsing.grouped_decimal,
}

PLAN_FIELDS: Mapping[str, FieldParser] = {
    "order_id": parsing.text,
    "stage": parsing.integer,
    "stage_type": parsing.text,
    "description": parsing.text,
    "order_type": parsing.text,
    "machine_code": parsing.text,
    "unit_cost": parsing.grouped_decimal,
    "plan_setup_h": parsing.plain_decimal,
    "pass_count": parsing.text,
    "plan_run_h": parsing.grouped_decimal,
    "effective_setup_h": parsing.plain_decimal,
    "effective_run_h": parsing.plain_decimal,
    "unit": parsing.text,
    "total_cost": parsing.grouped_decimal,
    "impressions": parsing.text,
    "scheduled_h": parsing.plain_decimal,
    "die_no": parsing.text,
    "scheduled_machine_id": parsing.text,
    "status": parsing.text,
    "sequence_no": parsing.text,
    "percent_done": parsing.text,
    "printed_qty": parsing.grouped_decimal,
    "start_date": parsing.calendar_date,
    "calc_start_date": parsing.calendar_date,
    "calc_end_date": parsing.calendar_date,
    "finish_date": parsing.calendar_date,
    "stop_code": parsing.text,
    "budgeted_cost": parsing.grouped_decimal,
}

_RESULT_TYPES: Mapping[FieldParser, str] = {
    parsing.text: "string",
    parsing.integer: "bigint",
    parsing.stage_suffix: "bigint",
    parsing.grouped_integer: "bigint",
    parsing.whole_quantity: "bigint",
    parsing.plain_decimal: parsing.DECIMAL_TYPE,
    parsing.grouped_decimal: parsing.DECIMAL_TYPE,
    parsing.calendar_date: "date",
    parsing.wall_clock_time: "timestamp_ntz",
}


def typed_schema(
    fields: Mapping[str, FieldParser], names: Iterable[str] | None = None
) -> str:
    """Return the DDL schema of the parsed fields, limited to ``names`` if given."""
    return ", ".join(
        f"{name} {_RESULT_TYPES[fields[name]]}" for name in names or fields
    )


@dataclass(frozen=True)
class FileLayout:
    """The field order, separator and encoding of a headerless text export."""

    fields: tuple[str, ...]
    separator: str
    encoding: str

    @property
    def width(self) -> int:
        """The number of fields on a full line."""
        return len(self.fields)

    @property
    def schema(self) -> str:
        """The raw DDL schema, with every field as a string, in file order."""
        return ", ".join(f"{name} string" for name in self.fields)


ENTRY_CSV = FileLayout(tuple(ENTRY_FIELDS), ",", "UTF-8")
ENTRY_TSV = FileLayout(tuple(ENTRY_FIELDS), "\t", "ISO-8859-1")
PLAN_TSV = FileLayout(tuple(PLAN_FIELDS), "\t", "ISO-8859-1")
