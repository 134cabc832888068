"""Order-history analytics on Spark: from raw shop exports to a private warehouse and dashboards."""

__version__ = "0.1.0"
