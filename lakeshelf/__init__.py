"""lakeshelf: layered retail analytics on Spark.

Raw CSV deliveries of customers and invoices are ingested into raw tables,
cleaned, versioned as a type-2 customer history, joined and aggregated into
daily sales, and served through views that mask columns and filter rows by
the reader's group.  Every job is a DataFrame plan, so Catalyst and adaptive
execution pick the physical strategy.
"""

__version__ = "0.1.0"
