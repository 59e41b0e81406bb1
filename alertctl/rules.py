"""Configurable business rules."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Processing centre B uses Pacific time.
_DEFAULT_TIME_ZONES = {"B": "America/Vancouver"}


@dataclass(frozen=True)
class Rules:
    """Settings for the delivery SLA, the time zones that determine transaction dates, and holiday regions.

    ``centre_zones`` overrides time zones by processing centre. Unlisted centres keep their defaults: Pacific time
    for centre B and ``default_zone`` for all others.
    """

    service_level_seconds: int = 1800
    centre_zones: Mapping[str, str] = field(default_factory=dict, hash=False)
    default_zone: str = "America/Toronto"
    holiday_regions: tuple[str, ...] = ("ON", "QC")

    def __post_init__(self) -> None:
        if self.service_level_seconds < 0:
            raise ValueError("The service level cannot be negative.")

    @property
    def zones(self) -> dict[str, str]:
        """The centre-specific time zones, with overrides applied to the defaults."""
        return {**_DEFAULT_TIME_ZONES, **self.centre_zones}


DEFAULT_RULES = Rules()
