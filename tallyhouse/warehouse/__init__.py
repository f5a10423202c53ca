"""ETL pipeline from export files through processed Parquet to keyed warehouse tables."""
