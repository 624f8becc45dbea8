"""DataFrame-to-DataFrame transformations, independent of sources and sinks.

Most are lazy. Iterative operators and those that detect hot keys trigger Spark jobs when called.
"""
