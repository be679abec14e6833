"""Writers: CSV shards, Parquet datasets and catalog tables."""
