"""Business constants of the planning jobs, gathered in one configuration object.

Every value here is a planning rule that a site may change; the jobs read them only
through :class:`PlanningConfig`, so one object describes one factory.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _facility_bom_codes() -> dict[str, str]:
    # Facility -> the BOM code that is valid at that facility.
    return {"20001": "20", "20005": "40", "20006": "45"}


def _plant_facilities() -> dict[str, str]:
    # Model plant name -> facility code of that plant.
    return {"PLANT A1": "20001", "PC10": "20005", "PC30": "20005", "SOUTH SP": "20006"}


def _facility_names() -> dict[str, str]:
    # Facility code -> plant name printed on reports (20005 is reported as PC30).
    return {"20001": "PLANT A1", "20005": "PC30", "20006": "SOUTH SP"}


def _time_unit_factors() -> dict[str, float]:
    # Routing operation-time unit code -> divisor factor of the rate formula.
    return {"1": 1.0, "2": 60.0}


@dataclass(frozen=True)
class PlanningConfig:
    """Constants of one factory. Defaults are the rules of the shipped plants."""

    facility_bom_codes: dict[str, str] = field(default_factory=_facility_bom_codes)
    plant_facilities: dict[str, str] = field(default_factory=_plant_facilities)
    facility_names: dict[str, str] = field(default_factory=_facility_names)
    time_unit_factors: dict[str, float] = field(default_factory=_time_unit_factors)
    # Lowest plausible line rate in pounds per hour; lower rates are raised to it.
    rate_floor: float = 4000.0
    # Constant shrinkage fraction published with every extrusion rate.
    shrinkage: float = 0.001
    # Unit weight used when the 500 lb override is switched on.
    override_weight: float = 500.0
    override_account: str = "lb/Unit"
    # Raw material must be ready this many days before the due date.
    raw_material_lead_days: int = 15
    # A campaign is "Close" to its work order when production / demand is in this band (percent).
    close_band: tuple[float, float] = (95.0, 105.0)
    entity: str = "ENTITY"
    # Planner week labels are the ISO week number plus this offset.
    week_offset: int = 3
    # Run number written on refresh-time outputs.
    refresh_run: str = "1"
    # Number of quantity buckets per item used by the nearest-size match.
    quantity_buckets: int = 64
    # Machine hours available in one week, the capacity a weekly extruder load is measured against.
    week_hours: float = 168.0


DEFAULT_CONFIG = PlanningConfig()
