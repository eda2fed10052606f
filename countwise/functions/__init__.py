"""Column functions: tokenizing, strict number parsing, time and record helpers.

All of them build Spark column expressions, so they run inside the JVM's
generated code, never in a Python worker.
"""
