"""Readers for warehouse tables, time-tracking exports, seeds and roster workbooks."""
