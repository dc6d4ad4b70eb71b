"""parcelhouse: a Spark-native property-sales warehouse.

Raw property sales and four economic indicator tables are cleaned, modelled
as conformed dimensions and facts with deterministic surrogate keys, checked
for key, reference and domain integrity, and queried through reports, named
measures and drill-across comparisons of facts of different grain.
"""

__version__ = "0.1.0"
