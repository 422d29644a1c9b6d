"""Tag lists, distances and switches of the eligibility analysis, as two presets.

``DOCUMENTED`` follows the published rules of the analysis: roads without a speed tag
count, 20 km/h zones and walking speed are already slow, only main roads seed protection
zones, gaps under 500 m along a road are bridged, residential roads are kept whole and
every kept stretch says why. ``AS_WRITTEN`` reproduces the original statement once its
syntax is repaired, including its null logic and its never-matching reason tests.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Road classes considered for a lower limit.
ROAD_CLASSES = ("residential", "primary", "secondary", "tertiary")
# Main road classes; under the documented rules only these pair with triggers.
MAIN_ROAD_CLASSES = ("primary", "secondary", "tertiary")
# maxspeed values the original statement treats as already limited.
AS_WRITTEN_SLOW_TAGS = ("30", "DE:zone:30")
# Non-numeric maxspeed values the documented rule treats as already limited.
DOCUMENTED_SLOW_TAGS = ("DE:zone:30", "DE:zone:20", "walk", "DE:living_street")
# amenity values of protected social facilities.
FACILITY_AMENITIES = ("school", "kindergarten", "childcare", "nursing_home", "hospital")
# building values of homes that call for noise protection.
HOUSING_BUILDINGS = ("residential", "apartments", "house", "terrace")

SOCIAL = "social_facilities"
NOISE = "noise_protection"


@dataclass(frozen=True)
class Rules:
    name: str
    speed_rule: str  # "as_written" or "documented"
    pairing_classes: tuple[str, ...]
    social_radius_m: float = 50.0
    noise_radius_m: float = 15.0
    zone_growth_m: float = 150.0
    closing_m: float = 250.0
    bridge_gap_m: float | None = 500.0
    anchor_distance_m: float = 1.0
    name_match_m: float | None = 400.0  # None: the box-overlap guard of the original
    typed_reasons: bool = True
    residential_whole: bool = True
    utm_lon0: float = 9.0
    grid_cell_m: float = 250.0
    arc_segments: int = 12  # outline segments per quarter circle when dissolving zones

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DOCUMENTED = Rules(name="documented", speed_rule="documented", pairing_classes=MAIN_ROAD_CLASSES)

AS_WRITTEN = Rules(
    name="as_written",
    speed_rule="as_written",
    pairing_classes=ROAD_CLASSES,
    bridge_gap_m=None,
    name_match_m=None,
    typed_reasons=False,
    residential_whole=False,
)

PRESETS = {"documented": DOCUMENTED, "as_written": AS_WRITTEN}
