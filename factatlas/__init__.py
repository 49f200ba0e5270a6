"""Extract typed infobox facts from wiki dumps, then index and search them with Spark."""

__version__ = "0.1.0"
