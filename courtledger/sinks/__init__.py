"""Writers and matching readers for Parquet, CSV, JDBC, JSON landing files and keyed tables."""
