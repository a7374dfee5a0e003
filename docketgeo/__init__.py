"""docketgeo: geographic analysis of eviction filings and census data on Spark.

The library selects housing cases from court tables, screens their geocodes,
places every filing in any number of boundary layers with a distributed
point-in-polygon join, counts filings per zone and month, carries census
estimates onto custom districts by area weighting, and publishes rates,
outlines and label points.  Every operator is a function from DataFrames to
DataFrames; nothing is collected to the driver.
"""

from docketgeo.config import Settings

__all__ = ["Settings"]
