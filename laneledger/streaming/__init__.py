"""Structured Streaming jobs that update stored results as new rows and files arrive.

Each ``start_*`` function takes a stream and an output folder, and returns the running query.
Without an ``interval``, the query processes all available data and stops; with one, such as
``"5 minutes"``, it keeps running on a processing-time trigger. Each ``stream_*`` job processes
the data available in the loaded tables and returns the result.
"""
