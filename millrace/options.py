"""Parse and format job options such as ``size=10s``. Options are declared by the signature of the job's entry point."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from millrace import shop
from millrace.formats.codec import Codec
from millrace.formats.json_codec import JsonCodec
from millrace.functions.times import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from millrace.plans.messages import DECLARED_AVRO
from millrace.schemas import Topic

CODECS: dict[str, Codec] = {"avro": DECLARED_AVRO, "json": JsonCodec()}
TOPICS = {topic.name: topic for topic in shop.TOPICS}

_CHOICES_BY_TYPE = {Codec: CODECS, Topic: TOPICS, bool: {"true": True, "false": False}}
_UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "ms": MILLISECOND}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``5s``, ``10m``, ``1h`` or ``7d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration such as 5s or 10m")
    return int(match[1]) * _UNITS[match[2]]


def default_options(entry_point: Callable) -> dict[str, str]:
    """Return the entry point's options and their defaults in command-line format."""
    parameters = inspect.signature(entry_point).parameters.values()
    return {
        option.name: _format_value(option.default)
        for option in parameters
        if option.default is not option.empty
    }


def parse_options(entry_point: Callable, assignments: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for the entry point."""
    known_options = default_options(entry_point)
    type_hints = get_type_hints(entry_point)
    options = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in known_options:
            raise ValueError(
                f"unknown option {name!r}; this job takes {', '.join(known_options) or 'none'}"
            )
        options[name] = _parse_value(text, type_hints[name])
    return options


def _parse_value(text: str, value_type: Any) -> Any:
    if get_origin(value_type) is UnionType:
        [inner_type] = set(get_args(value_type)) - {NoneType}
        return _parse_value(text, inner_type) if text else None
    if get_origin(value_type) is Sequence:
        return tuple(
            _parse_value(part, *get_args(value_type)) for part in text.split(",")
        )
    if choices := _CHOICES_BY_TYPE.get(value_type):
        if text not in choices:
            raise ValueError(f"{text!r} is not one of {', '.join(choices)}")
        return choices[text]
    return duration(text) if value_type is timedelta else value_type(text)


def _format_value(value: Any) -> str:
    if isinstance(value, timedelta):
        return next(
            f"{value // length}{unit}"
            for unit, length in _UNITS.items()
            if not value % length
        )
    if isinstance(value, tuple):
        return ",".join(map(_format_value, value))
    if value is None:
        return ""
    names = (
        name
        for choices in _CHOICES_BY_TYPE.values()
        for name, choice in choices.items()
        if choice is value
    )
    return next(names, str(value))
