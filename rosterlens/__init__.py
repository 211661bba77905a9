"""rosterlens: workforce-composition analytics on Apache Spark.

The package turns monthly staff-roster snapshots into one row per active
person, estimates a gender label from the first name with a caller-supplied
lexicon, and reports counts and shares by month, area, role and team. It also
summarises recruitment (applicants and hires), flattens labour-statistics
cubes published as JSON-stat, and compares shares with study admissions and
other companies.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions so that Catalyst can prune, push down and plan it; the
modules are grouped as follows:

* ``functions`` - column expressions (names, dates, shares, sizing checks)
* ``sources``   - readers and writers (parquet tables, CSV, workbooks,
  JSON-stat documents, plain-text name lists)
* ``operators`` - the relational building blocks (cleaning, labelling,
  composition counts, role matching, teams, recruitment, cubes, quality)
* ``plans``     - end-to-end reports and jobs over a folder of tables
* ``streaming`` - Structured Streaming jobs for arriving exports
"""

__version__ = "0.1.0"
