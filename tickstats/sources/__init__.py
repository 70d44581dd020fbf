"""Readers for the project's tables, text files and message-broker topics."""
