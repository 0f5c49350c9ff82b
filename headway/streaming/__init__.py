"""Continuous versions of the jobs, on Structured Streaming.

Sources are Kafka topics or landing folders of message files; every query
keeps its progress and state in its own checkpoint folder and can be
stopped and restarted at any point.
"""
