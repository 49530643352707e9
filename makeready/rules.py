"""Shop-floor constants and the business rules for converting logged work into earned hours."""

from dataclasses import dataclass
from datetime import time

# Labels as they appear in the shop-floor system's exports and in the reports.
SETUP = "Acerto"
RUN = "Produção"
IDLE = "Ocioso"
OPEN = "Aberto"
RUNNING = "Em Andamento"
COMPLETED = "Concluído"
SHIFTS = ("1 Turno", "2 Turno", "3 Turno")
NO_SHIFT = "Sem Registro"

UNKNOWN_STAGE = 0
SHIFT_MINUTES = 480
DAY_MINUTES = 1440


@dataclass(frozen=True)
class ShopRules:
    """Settings that may differ between plants.

    Attributes:
        press_stage: The stage for which earned hours are calculated.
        overrun_cap: Output is credited up to this multiple of the planned quantity.
        day_cutoff: Work that ends before this time belongs to the previous business date.
        first_shift_start: Start time of the first of the day's three eight-hour shifts.
        short_slice_min: Maximum slice length, in minutes, that is still assigned a shift under
            the duration rule.
    """

    press_stage: int = 201
    overrun_cap: float = 1.1
    day_cutoff: time = time(6, 35)
    first_shift_start: time = time(6, 0)
    short_slice_min: int = 30

    def __post_init__(self) -> None:
        if self.overrun_cap <= 0:
            raise ValueError("overrun_cap must be positive")
        if self.shift_start_minutes[-1] >= DAY_MINUTES:
            raise ValueError("all three shifts must begin on the same calendar day")

    @property
    def cutoff_minute(self) -> int:
        """Minute of the day at which a new business date begins."""
        return self.day_cutoff.hour * 60 + self.day_cutoff.minute

    @property
    def shift_start_minutes(self) -> tuple[int, ...]:
        """Minute of the day at which each of ``SHIFTS`` begins."""
        first_start_minute = (
            self.first_shift_start.hour * 60 + self.first_shift_start.minute
        )
        return tuple(first_start_minute + i * SHIFT_MINUTES for i in range(len(SHIFTS)))


DEFAULT_RULES = ShopRules()
