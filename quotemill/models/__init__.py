"""Statistical models and iterative algorithms.

Spark handles all partitioning and shuffling. Computations that built-in functions cannot express
run in NumPy inside tasks, on inputs of bounded size: one series, or one block of stocks.
"""
