"""Default timestamps, dates and page settings for the plans."""

import datetime

from roadbeat.operators.requests import PageDefaults

# Reference time for the live pages: 2024-03-18 23:00 UTC.
AS_OF = 1_710_802_800

# Start of the recent period used to detect emerging hotspots.
RECENT_FROM = datetime.date(2024, 3, 4)

# Train/test cutoff: models are trained on data before this date and evaluated on the rest.
PREDICT_FROM = datetime.date(2024, 3, 11)

PAGE_DEFAULTS = PageDefaults(city="port_averlin", date="2024-02-12")
