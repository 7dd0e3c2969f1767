"""Dates of the 2024 clearance campaign, used as defaults for job parameters."""

from datetime import date, datetime

CAMPAIGN_START = datetime(2024, 11, 18)
FIRST_DISPATCH = datetime(2024, 11, 23)
CAMPAIGN_LAST_DAY = date(2024, 12, 1)
CAMPAIGN_END = datetime(2024, 12, 2)

# Train/test split: auction models are trained on campaigns before this cutoff and evaluated on later ones.
MODEL_CUTOFF = datetime(2023, 1, 1)

# The revenue forecast covers the complete months of the campaign year before the campaign starts.
FORECAST_START = date(2024, 1, 1)
FORECAST_MONTHS = 10
