"""Default values for job parameters."""

from datetime import datetime

# Jobs take timestamps as arguments and never read the system clock, so reruns are deterministic.
LOAD_TIME = datetime(2025, 7, 1)
AS_OF = datetime(2025, 1, 15)
FORECAST_CUTOFF = datetime(2025, 3, 1)

SHOP_URL = "https://www.shop.example"
DATA_SOURCE = "scrapping"
UNKNOWN_BRAND = "Not Found"
