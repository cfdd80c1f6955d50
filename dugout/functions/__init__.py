"""Column expressions of the baseball domain: rates, innings, blends, shrinkage and lineup codes.

Each helper returns a native Spark ``Column`` so it compiles into whole-stage code; none is a
Python UDF. A zero denominator gives NULL (``try_divide``), never an error or infinity.
"""
