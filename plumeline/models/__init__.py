"""Statistical models fitted to the readings."""
