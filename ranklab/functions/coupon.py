"""Row-level coupon features as native Column expressions.

All expressions are ANSI-safe (``try_*`` forms) so that a malformed value
yields NULL instead of failing a task, and all of them stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text spellings that mean "no value" in the raw coupon log.
MISSING_SPELLINGS = ("null", "")

# Days after receipt within which a purchase counts as a redemption.
REDEEM_WITHIN_DAYS = 15

_RATIO_PATTERN = r"^[0-9]+(\.[0-9]+)?:[0-9]+(\.[0-9]+)?$"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DAY_PATTERN = r"^[0-9]{8}"


def missing_to_null(col: Column) -> Column:
    """Trimmed text, or NULL for SQL NULL, 'null' in any case, or blank text."""
    trimmed = F.trim(col)
    return F.when(F.lower(trimmed).isin(*MISSING_SPELLINGS), F.lit(None).cast("string")) \
        .otherwise(trimmed)


def parse_day(text: Column) -> Column:
    """Date from the first eight characters read as yyyyMMdd; NULL if not a real date.

    ``'20160516.0'`` reads as 2016-05-16, the way a day number written as a float
    is stored by some exporters.
    """
    head = F.substring(text, 1, 8)
    return F.when(head.rlike(_DAY_PATTERN + "$"),
                  F.try_to_date(head, "yyyyMMdd"))


def discount_features(rate_text: Column) -> dict[str, Column]:
    """(rate, threshold, reduction, type) of a discount text.

    ``'a:b'`` (spend a, save b) gives (1 - b/a, a, b, 1); a decimal r gives
    (r, 0, 0, 0); missing gives (1.0, 0, 0, NULL); any other text gives
    (NULL, 0, 0, NULL).
    """
    is_ratio = rate_text.rlike(_RATIO_PATTERN)
    is_decimal = rate_text.rlike(_DECIMAL_PATTERN)
    threshold = F.split_part(rate_text, F.lit(":"), F.lit(1)).try_cast("double")
    reduction = F.split_part(rate_text, F.lit(":"), F.lit(2)).try_cast("double")
    zero = F.lit(0.0)
    return {
        "discount_rate_value": (
            F.when(rate_text.isNull(), F.lit(1.0))
            .when(is_ratio, F.lit(1.0) - F.try_divide(reduction, threshold))
            .when(is_decimal, rate_text.try_cast("double"))
            .otherwise(F.lit(None).cast("double"))),
        "discount_threshold": F.when(is_ratio, threshold).otherwise(zero),
        "discount_reduction": F.when(is_ratio, reduction).otherwise(zero),
        "discount_type": (
            F.when(is_ratio, F.lit(1)).when(is_decimal, F.lit(0))
            .otherwise(F.lit(None).cast("int"))),
    }


def weekday_monday_one(day: Column) -> Column:
    """Weekday with Monday 1 to Sunday 7 (Spark's ``weekday`` starts at Monday 0)."""
    return (F.weekday(day) + 1).cast("int")


def receipt_date_features(day: Column) -> dict[str, Column]:
    """Weekday (Monday 1 .. Sunday 7), day of month and weekend flag of a date."""
    weekday = weekday_monday_one(day)
    return {
        "weekday": weekday,
        "day": F.dayofmonth(day).cast("int"),
        "weekday_type": F.when(weekday >= 6, F.lit(1)).otherwise(F.lit(0)),
    }


def redemption_label(received: Column, used: Column,
                     within_days: int = REDEEM_WITHIN_DAYS) -> Column:
    """-1 without a coupon; 1 when bought at most ``within_days`` after receipt; else 0."""
    return (F.when(received.isNull(), F.lit(-1))
            .when(used.isNotNull() & (F.datediff(used, received) <= within_days), F.lit(1))
            .otherwise(F.lit(0)))


def coupon_row_feature_columns(discount: str = "discount_rate",
                               received: str = "date_received",
                               used: str = "date_used") -> dict[str, Column]:
    """All per-row coupon features and the label, keyed by output column name."""
    cols = {}
    cols.update(discount_features(F.col(discount)))
    cols.update(receipt_date_features(F.col(received)))
    cols["label"] = redemption_label(F.col(received), F.col(used))
    return cols
