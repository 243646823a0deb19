"""ledgerlens: business analytics for a sales ledger, built on Spark SQL and MLlib.

The library turns a profile of five sales tables (products, customers, sales
fact, marketing campaigns and a monthly cost ledger) into revenue, customer,
product, basket, marketing, finance, alerting, forecasting and churn results.
Every operator is a function from DataFrames to a DataFrame; the ``plans``
package wires operators to a profile folder, and ``streaming`` keeps results
current as new ledger files arrive.
"""

__version__ = "0.1.0"
