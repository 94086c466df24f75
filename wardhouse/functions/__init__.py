"""Column-level functions: parsing, money, calendar keys and flags."""

from wardhouse.functions.conform import (
    clinical_date,
    covid_flag,
    date_key,
    encounter_class,
    event_time,
    feed_time,
    hour_boundaries,
    hours_between,
    is_covid,
    is_decimal_text,
    money,
    money_text,
    money_text_strict,
    month_text,
    parse_time,
    text_length,
)

__all__ = [
    "clinical_date",
    "covid_flag",
    "date_key",
    "encounter_class",
    "event_time",
    "feed_time",
    "hour_boundaries",
    "hours_between",
    "is_covid",
    "is_decimal_text",
    "money",
    "money_text",
    "money_text_strict",
    "month_text",
    "parse_time",
    "text_length",
]
