"""Monitoring thresholds and time limits."""

from __future__ import annotations

from dataclasses import dataclass, field, fields


def _setting_field(default: float | bool, description: str):
    return field(default=default, metadata={"meaning": description})


@dataclass(frozen=True)
class Rules:
    """Settings shared by the batch and streaming jobs. Fields ending in `_s` are durations in whole seconds."""

    gain: float = _setting_field(
        1.2, "factor on the raw concentration once a temperature is known"
    )
    temperature_coefficient: float = _setting_field(
        2.0, "amount added to the concentration per degree"
    )
    leak_threshold: float = _setting_field(
        5000.0, "calibrated values above this point to a leak"
    )
    leak_within_s: int = _setting_field(
        20, "two high readings, or two warnings, pair up if closer than this"
    )
    incident_gap_s: int = _setting_field(
        20, "longest pause between the alerts of one incident"
    )
    window_s: int = _setting_field(60, "length of a rolling average")
    slide_s: int = _setting_field(5, "time between two rolling averages")
    fault_factor: float = _setting_field(
        5.0, "a value above this many times its baseline is suspect"
    )
    fault_count: int = _setting_field(
        10, "number of suspect readings that make a fault"
    )
    fault_within_s: int = _setting_field(
        60, "the suspect readings of a fault span less than this"
    )
    disorder_s: int = _setting_field(10, "a reading this far behind its feed is late")
    silence_s: int = _setting_field(
        60, "a station that is quiet for longer has an outage"
    )
    stale_temperature_s: int = _setting_field(
        60, "an older temperature counts as stale"
    )
    slot_s: int = _setting_field(
        20, "length of the slots in which collocated sensors are compared"
    )
    agreement_tolerance: float = _setting_field(
        0.25, "share by which a reading may differ from its peers"
    )
    drop_redeliveries: bool = _setting_field(
        False, "remove resent copies of a reading before it is calibrated"
    )

    def __post_init__(self) -> None:
        for setting in fields(self):
            if setting.name.endswith("_s") and getattr(self, setting.name) <= 0:
                raise ValueError(f"{setting.name} must be positive")
        if self.window_s % self.slide_s:
            raise ValueError("window_s must be a multiple of slide_s")
        if self.fault_count < 2:
            raise ValueError("fault_count must be at least 2")
        if self.gain <= 0 or self.fault_factor <= 0:
            raise ValueError("gain and fault_factor must be positive")


DEFAULT_RULES = Rules()
