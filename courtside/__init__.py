"""courtside: basketball box-score analytics on Spark.

Landed team and player game logs are loaded into schema-checked raw tables,
staged incrementally, aggregated into ranked season marts, rendered as text
summaries, embedded, and searched by cosine similarity to answer questions.
Every step is a DataFrame job; nothing collects table data to the driver.
"""

__version__ = "0.1.0"
