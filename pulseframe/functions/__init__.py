"""Column functions: dates and times, parsed JSON, periods and units."""
