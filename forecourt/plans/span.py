"""The dates that calendar and planning jobs cover unless told otherwise."""

from __future__ import annotations

import datetime as dt

START = dt.date(2025, 10, 1)
END = dt.date(2026, 1, 31)
