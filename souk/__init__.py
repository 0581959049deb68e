"""souk: marketplace analytics and order processing on Apache Spark.

The library reads the marketplace tables (catalogue, customers, orders, cart
lines, refunds, sellers, plans, stock, the command log and raw catalogue
uploads) as DataFrames and offers:

* sales, refund and basket reports (``souk.plans``),
* integrity checks, cascading changes and derived summaries (``souk.operators``),
* typed loading of uploaded catalogue files (``souk.sources``),
* bulk operators that apply ordered seller and customer commands under the
  marketplace's business rules (``souk.operators``),
* Structured Streaming forms of the stateful jobs (``souk.streaming``).

Every job has an entry point of the form ``job(spark, path)`` in
``souk.jobs`` that reads the tables stored under ``path``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
