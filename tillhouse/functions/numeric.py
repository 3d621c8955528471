"""Exact monetary arithmetic. Results are decimals, rounded half away from zero."""


def money(amount: str) -> str:
    """Cast an amount to ``DECIMAL(18, 2)``, the type of all published money columns."""
    return f"CAST({amount} AS DECIMAL(18, 2))"


def money_or_zero(amount: str) -> str:
    """Cast an amount to the money type, replacing null with 0."""
    return money(f"coalesce({amount}, 0)")


def ratio(
    numerator: str, denominator: str, places: int = 2, precision: int = 18
) -> str:
    """Return the rounded quotient, or null if the denominator is 0.

    Limiting the numerator's precision gives the quotient a scale of at least 16, which avoids double-rounding
    errors for any denominator below a trillion.
    """
    return f"CAST(try_divide(CAST({numerator} AS DECIMAL(26, 6)), {denominator}) AS DECIMAL({precision}, {places}))"


def percentage(part: str, total: str, places: int = 2) -> str:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return ratio(f"100.0 * ({part})", total, places)


def mean(value: str, places: int = 2) -> str:
    """Build an aggregate that averages the non-null values, rounding only once."""
    return ratio(f"sum({value})", f"count({value})", places)


def money_sum(amount: str) -> str:
    """Build an aggregate that sums amounts with two decimal places.

    Summing integer cents is still exact, is about twice as fast as summing decimals, and shuffles less data.
    """
    return money(f"sum(CAST(({amount}) * 100 AS BIGINT)) * 0.01")


def money_mean(amount: str) -> str:
    """Build an aggregate that averages amounts with two decimal places, using ``money_sum``."""
    return ratio(money_sum(amount), f"count({amount})")


def if_positive(divisor: str, quotient: str) -> str:
    """Return ``quotient`` if ``divisor`` is positive, otherwise 0."""
    return f"CASE WHEN {divisor} > 0 THEN {quotient} ELSE 0 END"


def money_share(part: str, total: str) -> str:
    """Return the monetary amount ``part`` as a percentage of ``total``, or 0 if ``total`` is not positive.

    Optimized for row-level use on large tables. Integer division with one extra decimal place rounds identically to
    ``percentage`` and is several times faster. Amounts that would overflow fall back to ``percentage``.
    """
    thousandths = (
        f"try_cast(({part}) * 10000000 AS BIGINT) DIV CAST(({total}) * 100 AS BIGINT)"
    )
    fast_path = money(f"({thousandths}) * 0.001")
    return if_positive(total, f"coalesce({fast_path}, {percentage(part, total)})")
