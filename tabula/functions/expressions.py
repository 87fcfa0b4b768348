"""Column expressions shared by the reports. All are built-in Spark expressions, so
they run inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier labels, cheapest first, exactly as the hotel reports print them:
# cheap, mid-range, expensive.
TIER_LABELS: tuple[str, str, str] = ("Дешевый", "Средний", "Дорогой")

# Default tier bounds: a mean below the first is cheap, a mean between the two
# (both included) is mid-range, anything else is expensive.
TIER_BOUNDS: tuple[int, int] = (175, 300)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value) -> Column:
    """An exact decimal literal for a Python number."""
    return F.lit(Decimal(str(value)))


def sorted_distinct_list(c: Column | str, sep: str = ", ", collation: str | None = None) -> Column:
    """Aggregate: the distinct non-null values sorted and joined with ``sep``.

    Values sort by code point, or by ``collation`` (a Spark collation name such as
    ``"UNICODE"`` or ``"ru"``) when given. NULL, never an empty string, when the group
    has no value. A collation only orders: values that it holds equal stay apart.
    Group by key and value first where a group is large, so that every value is
    shuffled once. One group's distinct values must fit in one task's memory.
    """
    if collation is None:
        values = F.array_sort(F.collect_set(_col(c)))
        return F.when(F.size(values) > 0, F.array_join(values, sep))
    values = F.array_sort(F.transform(F.array_sort(F.collect_set(_col(c))), lambda x: F.collate(x, collation)))
    return F.when(F.size(values) > 0, F.array_join(values, sep).cast("string"))


def text_order(c: Column | str, collation: str | None = None) -> Column:
    """A sort key for text: code point order, or ``collation`` when given."""
    return _col(c) if collation is None else F.collate(_col(c), collation)


def distinct_count_of_set(c: Column | str) -> Column:
    """Aggregate: the number of distinct non-null values, from the same set as
    :func:`sorted_distinct_list` so both share one aggregation buffer."""
    return F.size(F.collect_set(_col(c))).cast("bigint")


def nights(check_in: Column | str, check_out: Column | str) -> Column:
    """Calendar days from check-in to check-out; negative when they are reversed,
    NULL for an open stay."""
    return F.datediff(_col(check_out), _col(check_in))


def stay_cost(price: Column | str, check_in: Column | str, check_out: Column | str) -> Column:
    """Exact decimal price times nights; NULL when either is unknown."""
    return _col(price) * nights(check_in, check_out)


def any_flag(condition: Column) -> Column:
    """Aggregate: 1 when at least one row of the group satisfies ``condition``, else 0."""
    return F.max(F.when(condition, 1).otherwise(0)).cast("int")


def tier_of_value(value: Column | str, bounds: tuple = TIER_BOUNDS) -> Column:
    """Tier number 1, 2 or 3 of a single price; NULL falls through to 3."""
    low, high = bounds
    v = _col(value)
    return F.when(v < _dec(low), 1).when(v.between(_dec(low), _dec(high)), 2).otherwise(3)


def tier_of_mean(total: Column | str, count: Column | str, bounds: tuple = TIER_BOUNDS) -> Column:
    """Tier number of the mean ``total / count`` without dividing.

    Comparing the exact sum with ``bound * count`` keeps the decision exact however
    many rows the mean covers. A group with no value (count 0) is tier 3.
    """
    low, high = bounds
    s, n = _col(total), _col(count)
    known = n > 0
    return (
        F.when(known & (s < _dec(low) * n), 1)
        .when(known & (s <= _dec(high) * n), 2)
        .otherwise(3)
    )


def tier_label(tier: Column | str, labels: tuple = TIER_LABELS) -> Column:
    """Label of tier number 1, 2 or 3; NULL for anything else."""
    t = _col(tier)
    return F.when(t == 1, labels[0]).when(t == 2, labels[1]).when(t == 3, labels[2])


def tier_rank(label: Column | str, labels: tuple = TIER_LABELS) -> Column:
    """Business rank 1, 2 or 3 of a tier label; NULL when the label is not one of them."""
    x = _col(label)
    return F.when(x == labels[0], 1).when(x == labels[1], 2).when(x == labels[2], 3)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """The decimal mean ``total / count`` to 15 places, NULL when ``count`` is 0.

    Used where a mean of decimals is rounded or ordered: 15 places decide a half-cent
    or a tie exactly for any group below 10**11 rows.
    """
    n = _col(count)
    return F.when(n > 0, _col(total).cast("decimal(24,2)") / n.cast("decimal(12,0)"))


def mean_of_ints(total: Column | str, count: Column | str) -> Column:
    """Mean of integers from their exact sum and count, as a double.

    The division is done once on exact operands, so equal fractions give equal
    doubles and ties compare equal. NULL when ``count`` is 0.
    """
    n = _col(count)
    return F.when(n > 0, _col(total).cast("double") / n.cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round halves away from zero (Spark's ``round``; ``bround`` would round to even)."""
    return F.round(_col(c), places)


def typed_null(data_type: str) -> Column:
    """A NULL literal of an explicit type, for padding a column a branch lacks."""
    return F.lit(None).cast(data_type)
