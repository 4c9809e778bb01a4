"""pagetide: a Spark-native pipeline for page-creation event streams.

Recorded feed frames are admitted and keyed, cleaned into flat records,
stored in four page tables keyed by page, user, domain and hour, and turned
into hourly, bot and top-user reports.  Every step is a DataFrame -> DataFrame
function, so the same code runs in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
