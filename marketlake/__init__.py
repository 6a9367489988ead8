"""A marketplace data warehouse on Spark that turns API pages into a tested star schema and KPIs."""

__version__ = "0.1.0"
