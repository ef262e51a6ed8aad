"""DataFrame-to-DataFrame transformations. Each accepts any DataFrame that has the required columns."""
