"""heatledger: climate-record and live-weather analytics on Spark."""

__version__ = "0.1.0"
