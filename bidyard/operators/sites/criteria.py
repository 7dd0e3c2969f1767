"""Configurable thresholds for the site analysis."""

from dataclasses import dataclass

from bidyard.operators.sales import DEFAULT_COUNTRY


@dataclass(frozen=True)
class SiteCriteria:
    """City eligibility criteria and report limits for site selection.

    Attributes:
        country: Country in which to open shops.
        reseller_count: Number of top resellers that a shop must not compete with.
        min_categories: Minimum number of product categories bought by a city's individual customers.
        min_zip_gap: Cities whose postal prefixes differ by at most this are treated as one metro area.
        site_count: Number of cities to select.
        ranking_length: Number of candidates shown in the ranking.
        trend_years: Number of calendar years covered by the trend.
    """

    country: str = DEFAULT_COUNTRY
    reseller_count: int = 30
    min_categories: int = 3
    min_zip_gap: int = 20
    site_count: int = 2
    ranking_length: int = 20
    trend_years: int = 3

    def __post_init__(self) -> None:
        negative_fields = [
            name
            for name, value in vars(self).items()
            if isinstance(value, int) and value < 0
        ]
        if negative_fields:
            raise ValueError(f"Must not be negative: {', '.join(negative_fields)}")


DEFAULT_CRITERIA = SiteCriteria()
