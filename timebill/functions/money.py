"""Pricing: whole rubles from billed minutes, and the ru-RU currency label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import RATE_RUB_PER_HOUR

NBSP = "\u00a0"
RUBLE = "\u20bd"


def cost_rub(minutes, rate: int = RATE_RUB_PER_HOUR) -> Column:
    """minutes / 60 * rate, rounded half up to whole rubles, in exact integer arithmetic.

    floor((m * rate + 30) / 60): summing minutes first and rounding once keeps an
    invoice total independent of the order a distributed sum visits its lines.
    Null minutes cost 0.
    """
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    scaled = F.coalesce(m, F.lit(0)).cast("bigint") * F.lit(int(rate)).cast("bigint") + F.lit(30)
    return ((scaled - F.pmod(scaled, F.lit(60))) / F.lit(60)).cast("bigint")


def currency_label(amount) -> Column:
    """Whole rubles grouped by three with U+00A0, then U+00A0 and the ruble sign: '1 275 ₽'."""
    a = F.col(amount) if isinstance(amount, str) else amount
    grouped = F.regexp_replace(F.format_number(a.cast("bigint"), 0), ",", NBSP)
    return F.concat(grouped, F.lit(NBSP + RUBLE))
