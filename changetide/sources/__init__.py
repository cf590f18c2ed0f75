"""Reading change tables: declared schemas, offset-range scans, resume points, ranged JDBC reads."""
