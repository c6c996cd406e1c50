"""Distributed property-market analytics on Spark.

The package turns raw French property-sale, geography and population
extracts into a seven-table relational model, checks the model's keys,
relations and value domains, publishes it, and answers market questions
such as price per square metre, regional rankings, quarterly growth and
sales per resident.  Every job is a DataFrame plan that Spark partitions,
shuffles and optimises; nothing is collected whole to the driver.
"""

__all__ = ["contract", "session"]
