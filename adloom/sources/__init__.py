"""Readers for landing tables, report files and email attachments."""
