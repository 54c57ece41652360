"""``DataFrame -> DataFrame`` transformations. They take rules and timestamps as arguments and use no storage paths."""
