"""The three detection rules: speeding, stopped vehicles and average-speed enforcement.

Every function expects position reports without nulls, as returned by `roadwatch.sources`.
"""
