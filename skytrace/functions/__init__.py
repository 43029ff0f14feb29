"""Column expressions for timestamps, geospatial calculations and identifiers."""
