"""Reading and writing data: table schemas and loading, repair of raw
delimited text into typed records, and delimited text sinks and sources."""
