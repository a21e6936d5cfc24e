"""K-means fitting: center initialization, Lloyd's algorithm and stopping rules.

Each round is one Spark job over cached points. Only ``k x d`` sums are returned to the driver.
"""
