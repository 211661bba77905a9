"""End-to-end reports and jobs over a folder of input tables.

Each public function here takes a ``SparkSession`` and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame; jobs
that store tables write them under a fresh folder of the session's shared
checkpoint folder unless a warehouse is given.
"""
