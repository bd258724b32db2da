"""DataFrame -> DataFrame operators over the listing tables."""
