"""A Bronze/Gold warehouse of contact-enrichment jobs, built on PySpark."""

__version__ = "0.1.0"
