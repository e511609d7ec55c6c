"""churnscope: customer-churn analytics on Spark.

Joins, validates, profiles and models telecom customer tables with the
DataFrame API and Spark ML. Every operator returns a lazy DataFrame or a
Spark ML stage; only small statistics (counts, fitted parameters) ever
reach the driver.

Subpackages:

* ``sources``    – declared schemas, typed loading, census reshaping, CSV/JDBC.
* ``functions``  – column expressions shared by the operators (hashing, parsing,
                   haversine distance, Yes/No handling).
* ``operators``  – DataFrame -> DataFrame operators and fitted transformers.
* ``plans``      – end-to-end jobs over a folder of source tables.
* ``streaming``  – Structured Streaming jobs over the scoring inbox.
"""

__version__ = "0.1.0"
