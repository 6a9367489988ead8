"""Decimal euro amounts and platform fee calculation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# The platform charges a 2% fee per sale. Sales of 50 euros or less are exempt.
FEE_RATE = Decimal("0.02")
FEE_FREE_THRESHOLD = Decimal("50")


def platform_fee(
    amount: Column, rate: Decimal = FEE_RATE, threshold: Decimal = FEE_FREE_THRESHOLD
) -> Column:
    """Calculate the fee on a decimal amount, rounded half up to cents. Null if the amount is null."""
    return (
        when(amount > threshold, amount * rate)
        .when(amount.isNotNull(), 0)
        .cast(AMOUNT_TYPE)
    )


def total_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
