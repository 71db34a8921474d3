"""Structured Streaming: refresh of the reporting table and intake of P&L lines as new source files land."""

from finmart.streaming.intake import monthly_totals, start_intake_stream
from finmart.streaming.refresh_stream import refresh_groups, start_refresh_stream, touched_groups

__all__ = ["monthly_totals", "refresh_groups", "start_intake_stream", "start_refresh_stream", "touched_groups"]
