"""Column expressions used inside the table jobs."""

from .labels import (
    DASH, card_state_label, date_label, duration_label, entry_time_label, status_label, time_breakdown,
    title_fallback, total_label, utc_date_label,
)
from .clock import utc_timestamp
from .money import cost_rub, currency_label
from .tags import NO_TAGS, group_tags, tag_names, tags_label

__all__ = [
    "DASH", "NO_TAGS", "card_state_label", "cost_rub", "currency_label", "date_label", "duration_label",
    "entry_time_label", "group_tags", "status_label", "tag_names", "tags_label",
    "time_breakdown", "title_fallback", "total_label", "utc_date_label", "utc_timestamp",
]
