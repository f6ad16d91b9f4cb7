"""Outcome flags of a race entry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status text that marks an entry as having finished, matched anywhere and in any letter case.
FINISHED_WORD = "finished"


def win_flag(position: Column) -> Column:
    """1 for a win, 0 otherwise, also when the position is missing."""
    return F.when(position == 1, 1).otherwise(0)


def podium_flag(position: Column) -> Column:
    """1 for positions 1 to 3, 0 otherwise, also when the position is missing."""
    return F.when(position.between(1, 3), 1).otherwise(0)


def finished_flag(status: Column, word: str = FINISHED_WORD) -> Column:
    """1 when the status text contains ``word`` in any letter case, else 0 (also for NULL).

    This is a substring test: "Not finished" counts as finished, "+1 Lap" does not.
    """
    return F.when(F.lower(status).contains(word.lower()), 1).otherwise(0)
