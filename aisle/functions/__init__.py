"""Column expressions shared by the operators."""

from aisle.functions.columns import (
    blank_to_null,
    cents,
    from_cents,
    hour_of_day,
    is_blank,
    line_amount,
    line_cents,
    money_sum,
    month_start,
    quarter_start,
    round_div,
    round_div_int,
    numbered_key,
    surrogate_key,
    utc_date,
    utc_hour,
    week_start,
)
