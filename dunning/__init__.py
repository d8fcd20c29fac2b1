"""Invoice recovery analytics on Spark.

From a payment log this package derives 30-day recovery labels and customer
history features, profiles them, trains and calibrates a recovery model, and
ranks unpaid invoices by expected recovered value (amount times probability)
so that an outreach team with capacity K contacts the best K invoices.

Sub-packages:

* ``functions`` - Column expressions (labels, ages, buckets, text parsing, rounding).
* ``sources``   - readers and writers (typed transactions, uploads, JDBC, model tables, CSV exports).
* ``operators`` - DataFrame operators (history, ranking, metrics, preprocessing, training, profiling).
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming versions of ingestion, features, monthly counts and scores.
"""

__all__ = ["schema"]
