"""Jobs that combine operators with file and table I/O.

Each job can run independently. If no output directory is given, the job writes to a new one under
`spark.checkpoint.dir`.
"""
