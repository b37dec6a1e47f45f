"""DataFrame transformations.

Building a column expression costs one JVM call per node, so large expressions that a stream needs
in every micro-batch come from cached functions. Reuse is safe because columns are immutable.
"""
