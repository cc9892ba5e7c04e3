"""Extract recorded API pages to the landing zone and load the landed files into the raw tables."""
