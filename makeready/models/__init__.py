"""Models trained on the log and plan data.

Predictive models use a time-based split: they are trained on rows before the holdout date and
evaluated on rows from that date on.
"""

from datetime import date

HOLDOUT_FROM = date(2024, 11, 1)
