"""changetide: change-data-capture on PySpark.

Reads change tables, cuts them into transaction-aligned batches under a row
budget, applies inserts, updates and deletes to keyed replicas in commit
order, and keeps restartable progress per application and table.
"""

__version__ = "0.1.0"
