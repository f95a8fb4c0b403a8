"""Exact money arithmetic on `decimal(18,6)` amounts and their `decimal(28,6)` sums.

Every result is rounded once, to six decimal places, half away from zero. Overflow and division by zero return
null regardless of the session's ANSI setting. Spark silently reduces the scale of a decimal whose precision
would exceed 38 digits, so long formulas are computed on scaled integers: micros (1e-6) or attos
(1e-18).
"""

from decimal import Decimal

MONEY_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"

_BILLION = "1000000000BD"


def to_money(value: str) -> str:
    """Cast to the money type, rounding to six decimal places."""
    return f"try_cast({value} AS {MONEY_TYPE})"


def to_total(value: str) -> str:
    """Cast to the wider type used for sums and differences."""
    return f"cast({value} AS {TOTAL_TYPE})"


def product(price: str, quantity: str) -> str:
    """Multiply `price` by `quantity`."""
    return to_money(f"{price} * {quantity}")


def quotient(dividend: str, divisor: str) -> str:
    """Divide `dividend` by `divisor`.

    Casting the dividend to maximum precision makes Spark round directly to six places. Otherwise the result
    is first rounded to about twenty places, and this double rounding can round up a value just below a half.
    """
    return to_money(f"try_divide(try_cast({dividend} AS decimal(38,6)), {divisor})")


def scaled(amount: str, numerator: str, denominator: str) -> str:
    """Compute `amount * numerator / denominator`."""
    exact_product = f"try_multiply({_to_micros(amount)}, {_to_micros(numerator)})"
    return to_money(f"try_divide({exact_product}, {_to_micros(denominator)} * 1000000)")


def share(base: str, rate: str, quantity: str, multiplier: str = "1") -> str:
    """Compute `multiplier * base * rate * quantity`, where `base` may be a sum."""
    return to_money(f"{share_attos(base, rate, quantity, multiplier)} * 1E-18BD")


def share_attos(base: str, rate: str, quantity: str, multiplier: str = "1") -> str:
    """Compute the unrounded value of `share`, in attos."""
    return f"try_multiply(try_multiply({_to_micros(rate)} * {_to_micros(quantity)}, {_to_micros(base)}), {multiplier})"


def to_attos(amount: str) -> str:
    """Convert an amount or sum to an integer number of attos."""
    return f"try_multiply({_to_micros(amount)}, 1000000000000BD)"


def quotient_attos(dividend: str, divisor: str) -> str:
    """Divide two sums without rounding, returning a struct for `rounded_sum`.

    `attos` is the quotient truncated toward zero and `rest` is the sign of the discarded fraction. Uses long
    division, nine digits at a time, so that no intermediate value exceeds 38 digits.
    """
    divisor_micros = f"nullif({_to_micros(divisor)}, 0)"
    scaled_dividend = f"({_to_micros(dividend)} * {_BILLION})"
    scaled_remainder = f"({scaled_dividend} % {divisor_micros} * {_BILLION})"
    high_digits = f"cast(try_divide({scaled_dividend} - {scaled_dividend} % {divisor_micros}, {divisor_micros}) AS decimal(38,0))"
    truncated = f"try_add(try_multiply({high_digits}, {_BILLION}), {scaled_remainder} div {divisor_micros})"
    return f"struct({truncated} AS attos, cast(sign({scaled_remainder} % {divisor_micros}) * sign({divisor}) AS int) AS rest)"


def rounded_sum(
    terms_attos: str, exact_quotient: str, divisor: Decimal = Decimal(1)
) -> str:
    """Compute (`terms_attos` + a `quotient_attos` column) / `divisor`, rounded as if at full precision.

    No rounding boundary lies strictly between two consecutive attos, so a sticky digit holding the sign
    of the discarded fraction can replace all the truncated digits.
    """
    total_attos = f"try_add({terms_attos}, {exact_quotient}.attos)"
    atto_tenths = f"try_add(try_multiply({total_attos}, 10), {exact_quotient}.rest)"
    return to_money(f"try_divide({atto_tenths}, {divisor.scaleb(19):f}BD)")


def differs(left: str, right: str) -> str:
    """Build the change predicate for costing steps. A null on either side gives null, treated as unchanged."""
    return f"({left} <> {right})"


def differs_null_safe(left: str, right: str) -> str:
    """Build the null-safe change predicate for reconciliation, where null equals only null."""
    return f"({left} IS DISTINCT FROM {right})"


def price_text(price: str) -> str:
    """Format a price with exactly six decimals and no padding or separators. Null stays null."""
    return f"cast({to_money(price)} AS string)"


def _to_micros(amount: str) -> str:
    return f"cast({amount} * 1000000 AS decimal(28,0))"
