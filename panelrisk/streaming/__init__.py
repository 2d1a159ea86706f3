"""Structured Streaming jobs that update results incrementally as Parquet files arrive in a folder.

Rows can arrive months late and must still be processed, so no job uses a watermark. State is stored in
Parquet tables rather than in executor memory, and each micro-batch is pre-aggregated and joined as a
static DataFrame.
Results are independent of batch boundaries, and a job restarted from its
checkpoint neither loses nor duplicates rows.
"""
