"""Spark-native sales-operations analytics for a multi-channel retail and wholesale business.

The package turns the operational tables of an order-taking back office (orders, order
lines, customers, products, dealers, promotions, returns and the stock, loyalty-point and
dealer-debt ledgers) into reports, listings, ledger replays, validation results and
audit trails.  Every public job is a function from DataFrames (or a table folder) to a
DataFrame; nothing is collected to the driver.

Layout:

* ``sources``   typed readers and writers for the tables, JSON export.
* ``functions`` reusable column expressions: text folding, business rules.
* ``operators`` distributed building blocks: global positions, ordered folds.
* ``plans``     the jobs themselves, grouped by business area.
* ``streaming`` Structured Streaming versions of the ledgers and the audit trail.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
