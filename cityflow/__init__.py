"""Road-traffic and air-quality analytics for a network of monitored sites, built on PySpark."""

__version__ = "0.1.0"
