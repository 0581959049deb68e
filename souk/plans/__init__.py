"""Reports: declarative DataFrame plans over the marketplace tables."""
