"""Reports on demand, fares and the flow of trips between zones."""
