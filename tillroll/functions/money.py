"""Exact money arithmetic.

Floating-point sums depend on summation order, and therefore on partitioning. Amounts are instead
summed as 64-bit integer cents, which supports totals up to 4e16 dollars, and converted back to
dollars at the end. Column arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_PLACES = 12
_FACTOR_PLACES = 20
FACTOR_SCALE = 10**_FACTOR_PLACES


def to_cents(amount: str, places: int = 2) -> Column:
    """Convert an amount with two decimal places to integer cents.

    If ``places`` is greater than 2, return a decimal that preserves fractional cents so that
    rounding can be deferred until after aggregation.
    """
    if not 2 <= places <= _MAX_PLACES:
        raise ValueError(f"Amounts can have 2 to {_MAX_PLACES} decimal places.")
    if places == 2:
        return F.expr(f"cast(rint(({amount}) * 100) as bigint)")
    return F.expr(f"cast({amount} as decimal({18 + places}, {places})) * 100")


def to_dollars(amount_cents: str) -> Column:
    """Convert integer cents to dollars."""
    return F.expr(f"({amount_cents}) / 100d")


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Return SQL for integer division, rounding half away from zero."""
    dividend = f"cast({numerator} as decimal(38, 0))"
    divisor = f"cast(nullif({denominator}, 0) as decimal(38, 0))"
    return f"((2 * {dividend} + if({dividend} < 0, -1, 1) * abs({divisor})) div (2 * {divisor}))"


def scaled_factor_sql(factor: str) -> str:
    """Return SQL that converts a double to a fixed-point integer scaled by ``FACTOR_SCALE``.

    The conversion uses the double's decimal string representation.
    """
    decimal_factor = f"cast({factor} as decimal(38, {_FACTOR_PLACES}))"
    return f"cast({decimal_factor} * {FACTOR_SCALE} as decimal(38, 0))"


def mean(total_hundredths: str, count: str) -> Column:
    """Return the mean to two decimal places, rounding half away from zero; null if ``count`` is 0.

    The total may be fractional. Truncating it to a multiple of 0.5 cannot move the mean across a
    rounding boundary.
    """
    doubled_total = (
        f"(cast({total_hundredths} as decimal(34, {_MAX_PLACES})) * 2) div 1"
    )
    return to_dollars(rounded_quotient_sql(doubled_total, f"2 * ({count})"))


def percent(part: str, total: str) -> Column:
    """Return one integer as a percentage of another to two decimals; null if ``total`` is 0."""
    return to_dollars(
        rounded_quotient_sql(f"cast({part} as decimal(20, 0)) * 10000", total)
    )


def rounded_product(amount: str, factor: str, divisor: int = 1) -> Column:
    """Return ``amount * factor / divisor`` as an integer, rounding half away from zero.

    ``amount`` is an integer. ``factor`` is a double interpreted by its decimal string
    representation, so 0.1 is exactly one tenth. The fast path uses doubles; only results that are
    very large or close to a rounding tie fall back to slower decimal arithmetic.
    """
    estimate = f"(({amount}) * ({factor}) / {divisor})"
    exact = rounded_quotient_sql(
        f"({amount}) * {scaled_factor_sql(factor)}", str(divisor * FACTOR_SCALE)
    )
    use_fast_path = (
        f"abs({estimate}) < 1e11d and abs({estimate} - rint({estimate})) < 0.499d"
    )
    return F.expr(f"if({use_fast_path}, cast(rint({estimate}) as bigint), {exact})")


def margin_percent(profit: str, revenue: str) -> Column:
    """Return profit as a percentage of revenue to two decimal places, rounding half to even.

    If revenue is zero, the margin is 0 when profit is nonzero and null otherwise.
    """
    return F.expr(
        f"""case when ({revenue}) != 0 then rint(({profit}) / ({revenue}) * 100 * 100) / 100
                 when ({revenue}) = 0 and ({profit}) != 0 then 0d end"""
    )
