"""Parameters of a run, frozen so that one object can be shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Census table codes for the variable aliases used by the indicators
# (five-year survey). Alias -> code, in the order the wide table lists them.
ACS_VARIABLES: dict[str, str] = {
    "tot_pop": "B01003_001",
    "pop_u18": "B17006_001",
    "med_inc": "B19013_001",
    "med_rent": "B25031_001",
    "his_pop": "B03002_012",
    "wh_pop": "B03002_003",
    "bl_pop": "B03002_004",
    "as_pop": "B03002_006",
    "rohh": "B25106_024",
    "thh": "B25106_001",
    "pop_bp": "B17020_002",
    "bp_u18": "B17006_002",
    "med_val": "B25097_001",
    "rcb1": "B25106_028",
    "rcb2": "B25106_032",
    "rcb3": "B25106_036",
    "rcb4": "B25106_040",
    "rcb5": "B25106_044",
}

# Indicator columns of a profiled zone, in published order.
INDICATORS: tuple[str, ...] = (
    "pop", "pvr", "cpr", "prh", "rhh", "mgr", "mpv", "mhi",
    "rb", "pca", "pcb", "pcw", "pch",
)

# Count estimates that are split by area weight (rcb is the sum of the five
# rent-burden bands).
APPORTIONED: tuple[str, ...] = (
    "tot_pop", "pop_bp", "pop_u18", "bp_u18", "rohh", "thh", "rcb",
    "as_pop", "bl_pop", "wh_pop", "his_pop",
)

# Substrings of a claim description that mark an eviction, matched
# case-sensitively anywhere in the text.
EVICTION_PATTERN = "RENT|FORCI|EVICT|DETAIN"

# Words kept in lower case inside a title-cased tribal area name.
SMALL_WORDS: tuple[str, ...] = (
    "of", "the", "and", "or", "in", "on", "at", "to", "for", "by", "a", "an",
)

# Radius of the sphere used for areas, in metres, and of the spherical
# Mercator projection (EPSG:3857).
EARTH_RADIUS_M = 6371010.0
MERCATOR_RADIUS_M = 6378137.0


@dataclass(frozen=True)
class Settings:
    """Literals of one refresh: the court selection, screening and geography."""

    district: str = "LARKSPUR"
    case_type: str = "SC"
    start: dt.date = dt.date(2018, 1, 1)
    as_of: dt.date = dt.date(2024, 7, 15)
    min_accuracy: float = 0.85
    state: str = "91"
    county_geoid: str = "91027"
    county_fp: str = "027"
    school_county: str = "LARKSPUR"
    tract_vintage_located: int = 2020
    tract_vintage_profiled: int = 2019
    congress_profiled: tuple[str, ...] = ("1",)
    acs_year: int = 2019
    acs_survey: str = "acs5"
    tract_name_suffix: str = ", Larkspur County, Westmark"
    # Grid cell size in degrees for the spatial joins; a point falls in one
    # cell, a zone is indexed in every cell its bounding box covers.
    cell_deg: float = 0.02
    # Width in metres of the x strips used to pair edges for overlap areas.
    strip_m: float = 2000.0
    # Largest zone index, in estimated bytes, that is broadcast to every task.
    broadcast_max_bytes: int = 256 * 1024 * 1024
    # Zone pairs whose weight falls below this are rounding noise.
    min_weight: float = 1e-12

    @property
    def cutoff(self) -> dt.date:
        """Last day of the month before ``as_of``: only complete months count."""
        return self.as_of.replace(day=1) - dt.timedelta(days=1)


DEFAULT = Settings()
