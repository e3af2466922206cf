"""Job plans: the registry pipeline composed from generic operators."""
