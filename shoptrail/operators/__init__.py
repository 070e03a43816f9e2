"""DataFrame transformations that do not read from or write to the warehouse.

Most are lazy and only build a query plan. Those that iterate, reuse a result or check sizes trigger
Spark jobs when called.
"""
