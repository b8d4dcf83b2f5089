"""DataFrame transformations used to build the plans and streams.

`by` lists the grouping columns, with null treated as a distinct key. If it is empty, an operator
works on the grand total. Monetary columns remain decimal in the results.

Most operators are lazy. Those that reuse an aggregate materialize it eagerly.
"""
