"""Output sinks: Parquet tables, the warehouse and relational databases."""
