"""Readers for landed inputs: fact files, forecast messages and files, event responses, archives."""
