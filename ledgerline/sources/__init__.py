"""Reading and writing tables: named source tables, versioned Parquet tables, JDBC."""
