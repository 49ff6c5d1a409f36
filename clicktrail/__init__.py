"""Campaign click analytics on Spark.

Reports, exports, ingest jobs, table maintenance and streams for a messaging-campaign
manager with personal short links: campaigns carry a button, recipients get links
tagged with it, taps on the button and clicks on the links are logged, and the
reports relate the two.  Every job is a function from DataFrames to DataFrames built
from Spark's own operators; ``*_job`` functions read the stored tables from a folder.
"""
