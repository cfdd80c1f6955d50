"""Pitching and batting rates from summed counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constant added to the fielding-independent pitching figure.
FIP_CONSTANT = 3.1


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pitching_rates(ip: Column, er: Column, h: Column, bb: Column, hr: Column, so: Column) -> dict[str, Column]:
    """ERA, WHIP, K/BB, HR/9, FIP and the bullpen pressure index ("ops") from summed counts.

    ``ops`` = 100 * (H + BB + HR) / IP is a pressure index, not on-base plus slugging.
    """
    return {
        "era": F.lit(9.0) * ratio(er, ip),
        "whip": ratio(h + bb, ip),
        "kbb": ratio(so, bb),
        "hr9": F.lit(9.0) * ratio(hr, ip),
        "fip": ratio(F.lit(13) * hr + F.lit(3) * bb - F.lit(2) * so, ip) + F.lit(FIP_CONSTANT),
        "ops": F.lit(100.0) * ratio(h + bb + hr, ip),
    }


def batting_rates(pa: Column, ab: Column, h: Column, h2: Column, h3: Column, hr: Column, bb: Column,
                  so: Column, hbp: Column, sf: Column, r: Column) -> dict[str, Column]:
    """AVG, OBP, SLG, OPS, ISO ("isop"), BB/K and run rate from summed counts."""
    avg = ratio(h, ab)
    obp = ratio(h + bb + hbp, ab + bb + hbp + sf)
    slg = ratio(h + h2 + F.lit(2) * h3 + F.lit(3) * hr, ab)
    return {
        "avg": avg,
        "obp": obp,
        "slg": slg,
        "ops": obp + slg,
        "isop": slg - avg,
        "bb_k": ratio(bb, so),
        "run_rate": ratio(r, pa),
    }
