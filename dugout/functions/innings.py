"""Innings pitched in baseball notation: 5.2 means five innings and two outs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def innings_to_outs(ip: Column) -> Column:
    """Outs = 3 * whole innings + round(10 * fraction); 0 when IP is NULL.

    A malformed ``.3`` counts three outs, as the feed's own rounding does.
    """
    whole = F.floor(ip)
    frac_outs = F.round((ip - whole) * F.lit(10.0))
    return F.coalesce((F.lit(3) * whole + frac_outs).cast("int"), F.lit(0))


def strict_innings_to_outs(ip: Column) -> Column:
    """Outs for well-formed notation only: NULL for a NULL IP or a fraction other than .0, .1, .2."""
    whole = F.floor(ip)
    tenths = F.round((ip - whole) * F.lit(10.0))
    return F.when(ip.isNotNull() & tenths.isin(0, 1, 2), (F.lit(3) * whole + tenths).cast("int"))


def outs_to_innings(outs: Column) -> Column:
    """Real innings: outs / 3."""
    return outs.cast("double") / F.lit(3.0)
