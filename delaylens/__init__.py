"""delaylens: transit delay records cleaned, combined and reported with Spark.

Bus, streetcar and subway incident sheets are landed in a Parquet lake,
cleaned into five published tables and summarised for a delay dashboard.
Every step is a lazy DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
