"""Writers: tab-separated text folders and versioned Parquet snapshot tables."""
