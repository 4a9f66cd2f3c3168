"""Zone geometries and zone assignment for trips that have only coordinates."""
