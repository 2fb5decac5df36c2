"""Column expressions that apply decimal arithmetic to prices stored as doubles.

Floating-point sums depend on row order, so 1.005 can round to either 1.00 or 1.01. Casting every
price to a decimal fixes that but is several times slower. Prices with up to three decimal places,
which is nearly all of them, therefore take a fast path as integer thousandths, and only the rest
fall back to decimals.

Sums are split into components that each accumulate without rounding, making them independent of row order.
Prices below 1e16 are decomposed into integer multiples of five decimal units. Larger prices overflow the decimal
type: their bits are assigned round-robin, in groups of 20, to six bins (binned summation, after Demmel and Nguyen),
which preserves the 100 bits below the largest price exactly and always absorbs lower-order bits.
"""

import math
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from shelfcensus.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = DecimalType(33, 17)

# Each price contributes less than 1e7 of each unit; a single wide decimal would allocate an object per row.
_UNITS = ("1e11", "1e4", "1e-3", "1e-10", "1e-17")
_NUM_BINS = 6
# Bin values are scaled down by 2**120 to prevent overflow.
_BIN_SCALE = f"{2.0**120}D"

SUM_PARTS = {f"units_{n}": LongType() for n in range(len(_UNITS))} | {
    f"bin_{n}": DoubleType() for n in range(_NUM_BINS)
}


def is_finite(price: ColumnOrName) -> Column:
    """Check that the price is not null, NaN or infinite. Supports Parquet predicate pushdown."""
    price = as_column(price)
    return (price > -math.inf) & (price < math.inf)


def is_positive(price: ColumnOrName) -> Column:
    """Check that the price is finite and above 0; shops report 0 and -1 for "not on sale"."""
    price = as_column(price)
    return (price > 0) & (price < math.inf)


def finite_or_null(price: ColumnOrName) -> Column:
    """Return the price, or null if it isn't finite."""
    return F.when(is_finite(price), as_column(price))


def round_money(amount: ColumnOrName) -> Column:
    """Round the decimal value to 2 places, with ties away from zero: 1.005 becomes 1.01."""
    return F.round(amount, 2)


def _to_thousandths(price: Column) -> Column:
    return F.rint(price * 1000)


def _fits_three_decimals(price: Column) -> Column:
    return (F.abs(price) < 1e11) & (_to_thousandths(price) / 1000 == price)


def _truncating_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def _bin_unit(magnitude: str, bin_index: int) -> str:
    """Build SQL for the value of the lowest bit in the bin's highest bit group up to ``magnitude``."""
    return f"pow(2D, 120 * floor((log2({magnitude}) + {1 - 20 * bin_index}) / 120) + {20 * bin_index})"


def exact_sum(price: str) -> list[Column]:
    """Build the ``SUM_PARTS`` aggregates for finite or null prices. Partial sums merge by component-wise addition."""
    price = f"`{price}`"
    amount = f"try_cast({price} AS {AMOUNT_TYPE.simpleString()})"
    thousandths = f"bigint(rint({price} * 1000))"
    use_fast_path = f"abs({price}) < 1e11 AND rint({price} * 1000) / 1000 = {price}"
    fast_exprs = [
        "NULL",
        f"{thousandths} div 10000000",
        f"{thousandths} % 10000000",
        "NULL",
        "NULL",
    ]
    fallback_exprs = [
        f"{amount} % {larger_unit}BD div {unit}BD"
        for larger_unit, unit in pairwise(("1e16", *_UNITS))
    ]
    parts = [
        f"if({use_fast_path}, {fast}, {fallback})"
        for fast, fallback in zip(fast_exprs, fallback_exprs)
    ]
    for unit in (
        _bin_unit(f"abs({price})", bin_index) for bin_index in range(_NUM_BINS)
    ):
        bits = f"{price} % ({unit} * {2**20}) - {price} % {unit}"
        parts.append(f"if(abs({price}) >= 1e16, ({bits}) / {_BIN_SCALE}, NULL)")
    return [F.expr(f"sum({part}) AS {name}") for part, name in zip(parts, SUM_PARTS)]


def with_mean(totals_df: DataFrame, output_col: str) -> DataFrame:
    """Add the mean, rounded to cents, given an :func:`exact_sum` of ``count`` prices from ``low`` to ``high``."""
    # Discard residuals below a bin's unit: they escaped absorption only because larger prices cancelled out.
    units = (
        _bin_unit("greatest(-low, high)", bin_index) for bin_index in range(_NUM_BINS)
    )
    bins = [
        f"if(abs(bin_{n}) >= {unit} / {_BIN_SCALE}, bin_{n}, 0D)"
        for n, unit in enumerate(units)
    ]
    approx_sum = " + ".join(
        f"coalesce(units_{n}, 0) * {unit}" for n, unit in enumerate(_UNITS)
    )
    amounts = [f"coalesce(units_{n}, 0) * {unit}BD" for n, unit in enumerate(_UNITS)]
    high_order_sum = (
        f"try_cast(_bins * {_BIN_SCALE} AS decimal(31)) + {' + '.join(amounts[:2])}"
    )
    low_order_sum = " + ".join(
        f"cast({amount} AS {AMOUNT_TYPE.simpleString()})" for amount in amounts[2:]
    )
    half_cents = "if(_whole + floor(_rest) >= 0, _whole + floor(_rest) + count, _whole + ceil(_rest) - count)"
    # At 1e16 and above, a double cannot represent cents, so no rounding is needed.
    mean = f"if(abs(_mean) < 1e16, {half_cents} div (2 * count) / 100, _mean)"
    return (
        totals_df.selectExpr("*", f"{' + '.join(reversed(bins))} AS _bins")
        .selectExpr(
            "*",
            f"200 * ({high_order_sum}) AS _whole",
            f"200 * cast({low_order_sum} AS {AMOUNT_TYPE.simpleString()}) AS _rest",
            f"try_divide(_bins, count) * {_BIN_SCALE} + try_divide({approx_sum}, count) AS _mean",
        )
        .select(*totals_df.columns, F.expr(mean).alias(output_col))
    )


def price_gap(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Compute ``high - low`` with decimal semantics, rounded half up to 2 places."""
    low, high = as_column(low), as_column(high)
    use_fast_path = _fits_three_decimals(low) & _fits_three_decimals(high)
    cents = F.floor((_to_thousandths(high) - _to_thousandths(low) + 5) / 10)
    decimal_result = round_money(
        high.try_cast(AMOUNT_TYPE) - low.try_cast(AMOUNT_TYPE)
    ).cast("double")
    return F.when(use_fast_path, cents / 100).otherwise(
        F.coalesce(decimal_result, high - low)
    )


def rounded_ratio(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Compute ``low / high`` for 0 < low <= high with decimal semantics, rounded half up to 4 places."""
    low, high = as_column(low), as_column(high)
    use_fast_path = _fits_three_decimals(low) & _fits_three_decimals(high)
    numerator = _to_thousandths(low).cast("long")
    denominator = _to_thousandths(high).cast("long")
    ten_thousandths = _truncating_divide(
        20_000 * numerator + denominator, 2 * denominator
    )
    # Rounding to 14 places first removes floating-point division error.
    return F.when(use_fast_path, ten_thousandths / 10_000).otherwise(
        F.round(F.round(low / high, 14), 4)
    )


def apply_markup(price: ColumnOrName, factor: Decimal) -> Column:
    """Return the double nearest to the decimal ``price * factor``, so that 1.1 times 3.00 equals 3.30."""
    price = as_column(price)
    numerator, denominator = factor.as_integer_ratio()
    scaled = _to_thousandths(price) * numerator
    use_fast_path = _fits_three_decimals(price) & (F.abs(scaled) < 2**53)
    decimal_result = F.try_multiply(price.try_cast(AMOUNT_TYPE), F.lit(factor)).cast(
        "double"
    )
    return F.when(use_fast_path, scaled / (1000 * denominator)).otherwise(
        F.coalesce(decimal_result, price * float(factor))
    )
