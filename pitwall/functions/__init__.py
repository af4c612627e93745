"""Column-level building blocks: parsers, formulas and the track dimension.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they stay inside whole-stage code generation and never leave the JVM.
"""
