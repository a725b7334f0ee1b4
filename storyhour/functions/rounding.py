"""Exact rounding of integer quotients, half away from zero.

Published metrics determine ranks and flags, so rounding a tie such as 41/40 = 1.025 must not
depend on floating-point representation error. The operands are column names or SQL expressions
of an integer type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def scaled_quotient(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the quotient times ``10**decimals``, rounded: 41/40 with 2 decimals is 103.

    The result is null if the denominator is zero.
    """
    dividend = f"bigint({numerator})"
    divisor = f"nullif(bigint({denominator}), 0)"
    scale = 10**decimals
    # Scale only the remainder before dividing, so a large sum cannot overflow. Rounding x half
    # away from zero is trunc(2x) - trunc(x), and DIV truncates.
    remainder = f"{dividend} % {divisor} * {scale}"
    return expr(
        f"{dividend} DIV {divisor} * {scale} + {remainder} * 2 DIV {divisor} - {remainder} DIV {divisor}"
    )


def rounded_quotient(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the rounded quotient as a double: 41/40 with 2 decimals is 1.03."""
    return scaled_quotient(numerator, denominator, decimals) / 10**decimals
