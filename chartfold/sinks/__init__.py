"""Writers for published outputs, report tables and incrementally updated tables."""
