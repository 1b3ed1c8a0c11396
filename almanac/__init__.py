"""almanac: a Spark-native engine for daily weather observations.

It ingests archive responses for any number of places, deduplicates and validates them with a
data-quality report, classifies each day as rainy and as comfortable for travel, builds monthly
climate profiles and ranks months and destinations, for one selection or a whole table of them.
"""

__version__ = "0.1.0"
