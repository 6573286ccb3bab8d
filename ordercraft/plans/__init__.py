"""Query plans over order lines: the cleaned fact, summary views, business questions,
exploration queries and warehouse jobs."""
