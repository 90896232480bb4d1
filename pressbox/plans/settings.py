"""Defaults of the publisher's jobs; every job takes them as parameters."""

# Origin prepended to report paths to form canonical article URLs.
SITE_ORIGIN = "https://www.dailyfolio.example"

# Reporting window of the recommender and the instant ages are measured from
# (2025-03-29 00:00:00 UTC, the day after the window).
WINDOW_START = "2025-03-01"
WINDOW_END = "2025-03-28"
AS_OF = 1743206400

# Name that pages append to their titles, as it reads without case, signs and spaces.
SITE_NAME = "dailyfolio"
