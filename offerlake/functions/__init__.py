"""``Column -> Column`` helpers built from native Spark expressions, with no Python UDFs."""
