"""Entity resolution: find names and records that refer to the same client."""
