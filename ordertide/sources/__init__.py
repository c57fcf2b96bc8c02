"""Reading and writing order data: Parquet tables, CSV files, JDBC and the warehouse."""
