"""Business parameters shared across jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Assumptions for a commercial review. Amounts are in rupees, or in crore if the name ends in ``_cr``."""

    history_months: int = 36
    forecast_months: int = 12
    fiscal_start_month: int = 4

    annual_revenue_target_cr: float = 1450
    expected_doctors: int = 1500
    expected_hospitals: int = 150
    expected_reps: int = 50

    margin_per_conversion: float = 5000
    overfunded_channel: str = "Print & Conferences"
    underfunded_channel: str = "Digital & CME"
    second_choice_channel: str = "KOL Engagement"
    reallocated_fraction: float = 0.5

    pressured_zones: tuple[str, ...] = ("North",)
    pressured_areas: tuple[str, ...] = ("Cardiology", "Diabetology")
    recaptured_fraction: float = 0.5
    white_space_capture: float = 0.5

    annual_rep_cost: float = 1_200_000
    annual_discount_rate: float = 0.12
    ramp_up_months: int = 12
    appraisal_months: int = 36

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Read overrides from a flat TOML file. Unknown keys raise an error, so typos are not silently ignored."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = overrides.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in overrides.items()
            }
        )
