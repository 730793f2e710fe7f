"""Column expressions shared by the operators. All are compositions of Spark built-ins,
so they stay inside whole-stage code generation."""

from runlens.functions.json import (
    container_text,
    first_scalar,
    json_fragment,
    json_scalar,
    parse_json,
    strict_integer,
)
from runlens.functions.text import fold, is_failure_status
from runlens.functions.time import date_key, read_utc_millis, read_wall_time, whole_seconds_between

__all__ = [
    "container_text", "first_scalar", "json_fragment", "json_scalar", "parse_json",
    "strict_integer", "fold", "is_failure_status", "date_key", "read_utc_millis",
    "read_wall_time", "whole_seconds_between",
]
