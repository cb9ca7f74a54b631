"""Deterministic monetary sums that do not depend on row order.

Floating-point addition is order-dependent, which could change customer ranks between runs. Each
amount is therefore split into whole cents, which sum exactly, and a remainder that is 0 for typical
prices. Unlike a decimal sum, this uses only primitive arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numeric import round_half_even

_REMAINDER_PLACES = 7
# Doubles at or above this limit have no fractional part, so the entire amount goes into the remainder.
_CENT_PRECISION_LIMIT = 2.0**53
# At or above this limit, rounding could overflow and the cents are negligible relative to the remainder.
_ROUNDING_LIMIT = 1e290


def whole_cents(amount: Column) -> Column:
    """Convert an amount to the nearest whole number of cents, as a double."""
    return F.when(amount >= _CENT_PRECISION_LIMIT, 0.0).otherwise(F.rint(amount * 100))


def cent_remainder(amount: Column) -> Column:
    """Return the remainder after subtracting ``whole_cents``, in currency units."""
    return amount - whole_cents(amount) / 100


def money_total(cents: Column, remainder: Column) -> Column:
    """Combine summed cents and summed remainders into an unrounded total."""
    return cents / 100 + remainder


def rounded_money_total(cents: Column, remainder: Column) -> Column:
    """Return the total rounded half to even to 2 decimal places.

    Floating-point error is rounded away first so that 1.015 is treated as a tie.
    """
    rounded = F.rint(cents + round_half_even(remainder * 100, _REMAINDER_PLACES)) / 100
    return F.when(remainder >= _ROUNDING_LIMIT, remainder).otherwise(rounded)
