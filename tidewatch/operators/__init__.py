"""DataFrame transformations.

Row-wise operators accept both batch and streaming input. Order-dependent operators take a ``carry`` state
argument: omit it for batch input, or pass the one that ``streaming.steps`` provides for each micro-batch.
"""
