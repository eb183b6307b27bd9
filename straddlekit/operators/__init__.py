"""The research steps, each a ``DataFrame -> DataFrame`` transformation."""
