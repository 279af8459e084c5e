"""Structured Streaming jobs that incrementally update tables as reports arrive.

Reports can arrive days late and must still be processed, so no watermarks are used. Small state
(a row per ship, a count per hour) is kept in Spark's state store. State as large as the input is
kept in the job's Parquet tables, where it can be pruned by time and uses no executor memory.
"""
