"""Column expressions shared by all jobs. They are native Spark SQL, never Python UDFs."""
