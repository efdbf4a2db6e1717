"""Micro-batch ingestion of message topics into document collections."""
