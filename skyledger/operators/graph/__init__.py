"""Graph algorithms.

PageRank and community detection run as iterative joins and aggregations over the edges. For connected
components and shortest paths, one message-passing step per Spark job would take forty jobs for a chain
of forty airports. Instead, edges are hash-partitioned into blocks of bounded size, each task solves its
block locally with numpy, and joins propagate the results between blocks until convergence.
"""
