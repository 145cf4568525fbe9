"""Parse, sum and round monetary amounts without binary floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.schema import MONEY

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_SIMPLE_AMOUNT_PATTERN = r"\A[0-9]{1,14}+(?:\.[0-9]{1,4}+)?\z"
_ZERO_PATTERN = r"\A[ +\-0.]*+(?:[eE]|\z)"
_BOUNDED_PRECISION_PATTERN = r"\A[ +\-0.]*+[0-9.]{1,19}+[0. ]*+(?:[eE]|\z)"
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is an ASCII decimal number, allowing a sign, an exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse ``text`` as ``decimal(18,4)``, returning null unless it is an exactly representable number.

    A plain cast would round ``-0.00001`` to a valid zero. A number in range and with few
    significant digits fits ``decimal(38,24)`` without loss, so it is exact if the two casts are equal.
    """
    amount = text.try_cast(MONEY)
    is_exact = (
        text.rlike(_BOUNDED_PRECISION_PATTERN)
        & F.abs(text.try_cast("double")).between(1e-4, 1e14)
        & (amount == text.try_cast("decimal(38,24)"))
    )
    fallback_amount = F.when(text.rlike(_ZERO_PATTERN), F.lit(0).cast(MONEY)).when(
        is_exact, amount
    )
    return F.when(text.rlike(_SIMPLE_AMOUNT_PATTERN), amount).when(
        is_number(text), fallback_amount
    )


def exact_sum(amount: Column | str = "amount") -> Column:
    """Return the decimal sum of ``amount``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def money_sum(amount: Column | str = "amount") -> Column:
    """Return :func:`exact_sum` as a double. Casting after aggregation keeps it independent of partitioning."""
    return exact_sum(amount).cast("double")


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, halves_to_even: bool = False
) -> Column:
    """Divide a count or monetary sum by a positive count, rounding the exact ratio to ``places`` decimals.

    Ties round away from zero unless ``halves_to_even`` is set. Plain division would round twice,
    giving the wrong result for values just below a tie.
    """
    dividend = (F.abs(numerator).cast("decimal(28,4)") * 10**MONEY.scale).cast(
        _INTEGER_DECIMAL_TYPE
    ) * 10**places
    divisor = denominator.cast(_INTEGER_DECIMAL_TYPE) * 10**MONEY.scale
    quotient = F.call_function("div", dividend, divisor)
    midpoint_diff = dividend % divisor * 2 - divisor
    should_round_up = (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
        if halves_to_even
        else midpoint_diff >= 0
    )
    return F.signum(numerator) * (quotient + should_round_up.cast("int")) / 10**places
