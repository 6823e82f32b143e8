"""Order readers and writers: CSV deliveries, Parquet layouts, the catalog and sample data."""
