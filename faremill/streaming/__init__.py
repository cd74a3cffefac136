"""Structured Streaming jobs that update tables as trips, requests and trial reports arrive.

`flows` defines the queries for any streaming source, and `live` connects them to growing
input tables. `replay` feeds a stored table to a stream in several batches, and `jobs` uses it
for bounded runs that return a result.
"""
