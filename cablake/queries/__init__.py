"""Named queries that take a SparkSession and a directory of Parquet tables and return a DataFrame.

Each query runs library plans and jobs end to end. Queries that write data use their own lake in
the scratch directory, which persists until the application exits.
"""
