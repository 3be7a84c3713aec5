"""Keep a contact-center star schema current from change files, and report on it with Spark."""

__version__ = "0.1.0"
