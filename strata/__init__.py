"""strata: a layered (bronze / silver / gold) retail sales warehouse built on Spark.

Raw CRM and ERP feeds land unchanged in bronze, are cleaned and conformed in
silver, and are published as a gold star schema (customer and product
dimensions around a sales fact).  Every step is a DataFrame -> DataFrame
function built from Spark's own expressions, so the same code runs in a
local session and on a cluster.
"""

__version__ = "0.1.0"
