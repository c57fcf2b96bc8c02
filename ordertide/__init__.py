"""ordertide: order ingestion and sales analytics on Spark.

Orders arrive as one exported order file and as raw landed batches. The
library loads them into a keyed ``orders`` table partitioned by order month,
checks new orders against four data-quality rules, quarantines what fails
with a reason, keeps the ``daily_sales`` and ``city_revenue`` summaries
current by recomputing only the keys a batch touched, and reports on sales.

Everything is expressed with DataFrame operations so that Catalyst can prune
columns, push filters into the scans and choose join strategies; no Python
runs per row.
"""

__version__ = "0.1.0"
