"""Jobs over the distributor, landing and rate tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write
reports or keep state put them below the session's checkpoint folder.
"""
