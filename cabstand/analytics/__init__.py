"""Financial, location, demand and weather reports built on clean trips.

Every report aggregates the trips before applying window functions or self-joins. The size of the
aggregate is bounded by the date range and the number of zones, regardless of skew across boroughs.
"""
