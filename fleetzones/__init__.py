"""Geofencing and zone analytics for vehicle fleets, on Spark tables and streams."""
