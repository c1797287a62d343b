"""Table operators: each is a ``DataFrame -> DataFrame`` function."""
