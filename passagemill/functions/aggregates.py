"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 instead of null."""
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), F.lit(0))
