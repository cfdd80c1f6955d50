"""Dates and timestamps of games."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Calendar date from year, month, day; NULL for an impossible date such as April 31."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def season_of_game_id(game_id: Column) -> Column:
    """The season: first four characters of the game id, as an integer."""
    return F.substring(game_id, 1, 4).try_cast("int")


def log_date(year: Column, month_day: Column) -> Column:
    """Date of a log entry from its season and its 'MM-dd' text; NULL if invalid."""
    return F.try_to_date(F.concat(year.cast("string"), F.lit("-"), month_day), "yyyy-MM-dd")


def start_timestamp(date: Column, hhmm: Column) -> Column:
    """Game start as timestamp without zone from a date and 'HH:mm'; NULL if either is invalid."""
    text = F.concat(date.cast("string"), F.lit(" "), hhmm)
    return F.when(hhmm.rlike("^[0-9]{2}:[0-9]{2}$"), text.try_cast("timestamp_ntz"))


def minutes_before(ts: Column, minutes: int) -> Column:
    return ts - F.expr(f"INTERVAL {int(minutes)} MINUTES")
