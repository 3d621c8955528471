"""Category hierarchy and sales rollups."""
