"""vigil: threshold alerting over JSON and typed security logs on Spark.

A detection rule filters events by one field, counts them in event-time
windows (overall or per key) and raises an alert, naming the events behind
it, for every window holding more than a set number of events. The same
rule runs on historical tables and, through Structured Streaming, on live
feeds.
"""
