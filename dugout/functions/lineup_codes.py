"""Batting-order roles and weights, and batting-side codes of lineup rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each batting-order slot 1..9 in the lineup strength sum; any other slot weighs 1.0.
ORDER_WEIGHTS = {1: 1.10, 2: 1.12, 3: 1.15, 4: 1.10, 5: 1.05, 6: 1.00, 7: 0.95, 8: 0.90, 9: 0.85}

# Batting-side codes as the feed writes them (Korean or Latin letters), mapped to L / R / S.
BAT_SIDE_CODES = {"좌": "L", "L": "L", "우": "R", "R": "R", "양": "S", "S": "S"}


def _map_literal(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def order_weight(order_num: Column) -> Column:
    """Weight of a batting-order slot; 1.0 for anything but 1..9 (including NULL)."""
    return F.coalesce(F.try_element_at(_map_literal(ORDER_WEIGHTS), order_num), F.lit(1.0))


def order_role(order_num: Column) -> Column:
    """1-2 TableSetter, 3-5 Cleanup, 6-9 Lower, anything else Other."""
    return (F.when(order_num.between(1, 2), F.lit("TableSetter"))
            .when(order_num.between(3, 5), F.lit("Cleanup"))
            .when(order_num.between(6, 9), F.lit("Lower"))
            .otherwise(F.lit("Other")))


def bat_side(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """L / R / S from a batting-side code; NULL for anything not in the mapping."""
    return F.try_element_at(_map_literal(mapping or BAT_SIDE_CODES), code.cast("string"))


def batting_order_number(order: Column) -> Column:
    """Integer slot for '1'..'9'; NULL for 'P', NULL or anything else."""
    return F.when(order.isin(*[str(i) for i in range(1, 10)]), order.cast("int"))
