"""A Spark warehouse and analytics library for listed real-estate and agribusiness funds."""
