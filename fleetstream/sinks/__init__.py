"""Writers: Parquet folders, warehouse tables, topics (or message files), CSV and databases."""
