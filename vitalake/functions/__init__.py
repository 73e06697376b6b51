"""Column expressions shared by the jobs; all run inside the JVM."""

from vitalake.functions.text import (
    label_slug,
    normal_label,
    parse_number,
    to_int,
    trim_space,
    upper_trimmed,
    lower_trimmed_or_null,
    is_blank,
)
from vitalake.functions.blood import blood_group_norm, rhesus_norm

__all__ = [
    "label_slug",
    "normal_label",
    "parse_number",
    "to_int",
    "trim_space",
    "upper_trimmed",
    "lower_trimmed_or_null",
    "is_blank",
    "blood_group_norm",
    "rhesus_norm",
]
