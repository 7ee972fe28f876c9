"""bloomcast: water-quality curation and algal-bloom alert forecasting on Spark.

Long lab results, depth profiles and weather readings become one clean row per sampling
site and month; lag and rolling features feed per-site classifiers that forecast next
month's alert level. Every step is a DataFrame operator over many water bodies at once.
"""

__version__ = "0.1.0"
