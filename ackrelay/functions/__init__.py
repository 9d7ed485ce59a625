"""Column expressions used by the operators: payload decoding, durations, offsets, clocks.

Everything here builds built-in Spark expressions, so it runs inside whole-stage
code generation with no Python in the hot path.
"""
