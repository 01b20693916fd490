"""Reading snapshots and writing per-tenant datasets."""
