"""shoplake: Spark jobs for a small online shop's data and the telemetry of its pipelines.

Commerce: synthesize and land entity tables as numbered CSV generations, publish them
as framed Avro messages, stage the topics with Structured Streaming, clean the staged
records and model them as a star schema that is stored and loaded into warehouse tables.

Telemetry: map StatsD events to labelled series and aggregate them, parse metrics
exposition pages into samples and JSON snapshots, and route JSON telemetry documents
into day-partitioned index tables.

Every job is a function from DataFrames (or table paths) to DataFrames.
"""
