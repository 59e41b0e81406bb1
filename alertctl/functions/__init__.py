"""Column expressions for value parsing, calendars and business rules. All run inside the JVM.

Columns are immutable and session-independent, so the larger static expressions are built once and cached.
"""
