"""Reports for the trading desk: position, exposure, peak load obligations and forecast revisions."""
