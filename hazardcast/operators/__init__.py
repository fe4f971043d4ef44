"""DataFrame -> DataFrame steps of the feeds and the consumer."""
