"""Structured Streaming jobs for loading, cleaning and computing statistics.

Each job stores its checkpoint and output table in one folder, and resumes from the checkpoint on restart.
Reports may be duplicated or arrive arbitrarily late, so no job uses a watermark to evict state.
"""
