"""Run parameters of the shipped jobs.

The jobs reproduce the cycle that closes the 2024 import year: golden records and
flags are stamped with ``AS_OF`` and two-digit years are read against its year,
so 51 means 1951 and 00 means 2000.  Every job takes these as plain values, so a
run can be repeated exactly.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)
PIVOT_YEAR = AS_OF.year
