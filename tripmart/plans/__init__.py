"""Built-in plans: each job or analysis is a function taking a SparkSession and a source directory.

Each plan can run standalone. It derives its inputs from the source tables on the fly, so Spark
prunes and fuses the upstream layers instead of materializing them, and it persists only its own
output. Plans that write data take a ``warehouse_dir``; if it is omitted, they write to a temporary
warehouse in the session's shared directory.

Where a plan can be expressed in SQL, ``sql/<plan>.sql`` holds the equivalent DuckDB query, and the
tests compare the two results.
"""
