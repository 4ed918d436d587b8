"""DataFrame -> DataFrame operators of the attack analysis.

Operators know nothing about where their input comes from; they take
DataFrames and parameters and return lazy DataFrames.
"""
