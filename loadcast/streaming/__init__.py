"""Structured Streaming jobs that update tables as feed and profile files arrive.

Feed rows can arrive months late and must still be processed, so no stream uses a watermark. Stream
state is persisted in the checkpoint or in tables of the output folder, never only on an executor.
"""
