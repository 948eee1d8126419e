"""Schema-agnostic DataFrame operators.

Each operator takes a DataFrame plus column names and rules and returns a
new DataFrame.  Almost all are lazy, so callers can chain them and let
Catalyst optimise the whole plan.  The few that must materialise an
intermediate result to stay correct and parallel at scale (gap-free global
positions, the row ids of the rejected-row quarantine) checkpoint it to the
session's checkpoint folder and say so.
"""
