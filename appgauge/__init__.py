"""Product analytics on Spark for an app with a news feed and a messenger."""

__version__ = "0.1.0"
