"""Readers for data landed from the sheet service, the record service and the historian."""
