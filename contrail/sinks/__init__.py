"""Writers for reports, bucketed files, bins and versioned tables."""
