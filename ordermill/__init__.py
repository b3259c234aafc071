"""ordermill: retail order analytics on Apache Spark.

Order lines, the customer master and the product catalog are typed, checked,
joined into one master table and turned into profit and purchase reports.
Everything is expressed with DataFrames so Catalyst plans and Spark executes
the work; see README.md for the module map.
"""

__version__ = "0.1.0"
