"""DataFrame -> DataFrame operators of the analytics domain, one module per area."""
