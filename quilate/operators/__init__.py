"""DataFrame transformations. Jobs are responsible for reading inputs and writing outputs.

Most operators are lazy. Those that iterate, or need to measure a large input to join it safely,
trigger Spark jobs when called and store intermediate results under ``spark.checkpoint.dir``.
"""
